"""Readers and writers: stored tables, message streams and sinks."""
