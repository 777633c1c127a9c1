"""Column expressions for JSON field extraction, string parsing and time arithmetic."""
