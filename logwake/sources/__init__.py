"""Data sources and sinks: text files, message topics, tables and working folders."""
