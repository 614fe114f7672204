"""Batch and streaming analytics of vehicle passages at road checkpoints, built on PySpark."""
