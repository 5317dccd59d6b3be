"""Column expressions for cutting and parsing text."""
