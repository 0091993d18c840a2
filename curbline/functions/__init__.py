"""Column expressions for timestamps, time windows and strict field parsing."""
