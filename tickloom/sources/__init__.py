"""Data sources and sinks: tables, topics, databases and CSV files."""
