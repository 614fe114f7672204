"""Graph algorithms on edge lists with ``source`` and ``target`` columns.

They use iterative joins regardless of graph size and stage each pass's result in the shared directory.
"""
