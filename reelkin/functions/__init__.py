"""Column expressions for JSON strings, tokens, baskets, search patterns and timestamps."""
