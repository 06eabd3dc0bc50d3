"""Readers and writers: raw extracts, layer tables, publishing."""
