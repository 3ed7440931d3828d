"""Batch jobs that persist their results. Each is safe to rerun after an interruption at any point."""
