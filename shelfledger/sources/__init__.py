"""Readers and writers for input tables, zip archives, CSV files and the target directory."""
