"""Transformations shared across jobs, so that each domain concept has a single definition."""
