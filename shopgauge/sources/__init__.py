"""Readers for source tables, result files and directory trees of text files."""
