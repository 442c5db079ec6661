"""Data sources and sinks: input folders, tables, landing files, HTTP and SQL databases."""
