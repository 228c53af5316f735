"""Readers and parsers for every study source, and the writers of derived tables."""
