"""Readers and writers: files, catalog tables, databases and message sinks."""
