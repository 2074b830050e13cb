"""Column expressions for string parsing, exact money arithmetic and timezone-naive timestamps."""
