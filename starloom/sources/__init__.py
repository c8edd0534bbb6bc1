"""Readers and writers: raw tables, CSV extracts held as lines, and the warehouse layers."""
