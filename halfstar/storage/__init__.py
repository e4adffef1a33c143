"""Storage for intermediate results and output tables. Caller-supplied paths are never overwritten or deleted."""
