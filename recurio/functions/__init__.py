"""Column expressions: text parsing and calendar arithmetic."""
