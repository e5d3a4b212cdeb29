"""Data sources and sinks: exported tables, CSV files and the job output store."""
