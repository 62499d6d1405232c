"""Column-level building blocks: tolerant casts, quality rules, period clocks,
calendar labels, header names and small statistics, all built-in expressions."""
