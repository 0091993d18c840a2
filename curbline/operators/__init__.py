"""Reusable DataFrame transformations shared by jobs, analyses and streams."""
