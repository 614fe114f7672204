"""Detect and remove near-duplicate documents and duplicate passages."""
