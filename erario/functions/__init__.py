"""Column-level building blocks: expressions and JSON readers."""
