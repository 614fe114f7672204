"""Streaming jobs that track individual vehicles."""
