"""Readers and writers: input tables, landed files, text formats and saved models."""
