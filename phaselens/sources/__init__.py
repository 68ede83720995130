"""Readers and writers for input tables, trace text, output folders and versioned tables."""
