"""Utilities for distributing joins, windows and iterative algorithms evenly across a cluster."""
