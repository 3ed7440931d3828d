"""Data sources and sinks: log folders, log line archives and stored tables."""
