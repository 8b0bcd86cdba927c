"""Warehouse batch jobs. Each is safe to rerun after a failure."""
