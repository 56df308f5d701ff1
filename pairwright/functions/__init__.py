"""Column expressions for texts, pairs and vectors."""
