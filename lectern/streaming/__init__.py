"""Structured Streaming jobs over arriving feed lines and listing pages."""
