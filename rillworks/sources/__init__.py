"""Data sources and sinks: text files, topics and tables maintained by streaming jobs."""
