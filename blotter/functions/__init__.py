"""Column expressions shared by the operators: quarters, typing, CSV and JSON text."""
