"""Column expressions for text, numbers, CSV fields, search patterns and geometry."""
