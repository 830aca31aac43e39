"""Readers and writers: stored tables, delivered text lines, triplets, archives."""
