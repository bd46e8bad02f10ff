"""Batch jobs that write tables and files. Each is safe to rerun after an interruption."""
