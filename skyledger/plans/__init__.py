"""Batch jobs that write tables. Each job is safe to rerun after an interruption at any point."""
