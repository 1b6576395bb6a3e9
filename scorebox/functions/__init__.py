"""Column expressions for scoring rules and typed access to JSON documents."""
