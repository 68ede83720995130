"""Column expressions for phases, pattern sets, timestamps and trace lines."""
