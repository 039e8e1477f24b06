"""Readers and writers for input tables, landed pages, and the archive and its metadata."""
