"""Detects license notices in documents."""
