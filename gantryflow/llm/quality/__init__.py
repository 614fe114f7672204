"""Classify documents as clean or low quality."""
