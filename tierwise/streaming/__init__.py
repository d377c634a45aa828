"""Triggered streams that update tables with exactly-once semantics and no cutoff for late data."""
