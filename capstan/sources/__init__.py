"""Readers and writers: corpus layouts, assignments CSV, label dictionary, tables."""
