"""Readers: recorded tables, text files, partitioned CSV, databases, queues
and synthetic generators."""
