"""Readers for the consultation's raw inputs: CSV exports, JSON feed lines,
stored HTML listing pages, and the original file formats."""
