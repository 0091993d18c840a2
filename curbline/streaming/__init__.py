"""Restartable Structured Streaming jobs, each writing its results to a single output directory."""
