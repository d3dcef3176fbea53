"""Table-level operators: keyed loads, surrogate keys, audits, graph and sketch helpers."""
