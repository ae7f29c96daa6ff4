"""DataFrame operators: lazy transforms from tables to tables."""
