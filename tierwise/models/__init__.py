"""Reproducible models of tiers and buyers."""
