"""Readers and writers: input tables, extracts, the evidence packet and stored tables."""
