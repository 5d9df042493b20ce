"""Column expressions: cleaning profiles and token-set scoring."""
