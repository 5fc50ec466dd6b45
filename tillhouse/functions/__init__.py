"""Column expressions for text, numbers, timestamps and sale lines."""
