"""Readers and writers: tables, the source file, the topic and landed files."""
