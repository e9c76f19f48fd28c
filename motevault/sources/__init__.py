"""Readers and writers for input tables, the archive, the manifest and the history service."""
