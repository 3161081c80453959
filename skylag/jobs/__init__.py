"""Batch jobs that connect operators to storage, write reports and are safe to rerun."""
