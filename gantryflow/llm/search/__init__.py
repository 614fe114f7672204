"""Nearest-neighbour searches over embedding vectors."""
