"""Readers and writers for files, topics, stores and SQL databases."""
