"""Column expressions: codes, names, text cleaning and sizes."""
