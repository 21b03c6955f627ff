"""Readers and writers: the input tables, uploaded CSV text, versioned and delimited tables."""
