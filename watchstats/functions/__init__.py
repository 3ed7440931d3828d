"""Column expressions for parsing playback logs: numbers, timestamps, property bags and TSV lines."""
