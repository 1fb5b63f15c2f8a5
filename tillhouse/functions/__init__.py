"""Column expressions for JSON values, type conversions, money, timestamps and text."""
