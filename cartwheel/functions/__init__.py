"""Column-level business rules, exact measures and join helpers."""
