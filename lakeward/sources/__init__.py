"""Table schemas, readers and exact-round-trip exchange formats."""
