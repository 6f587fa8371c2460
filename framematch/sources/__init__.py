"""Data sources and sinks: tables, file directories, keyed stores and message channels."""
