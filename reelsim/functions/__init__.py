"""Column expressions used by the reelsim operators."""
