"""Data sources and sinks: extracts, databases, files and the warehouse."""
