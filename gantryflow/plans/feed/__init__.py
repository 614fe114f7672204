"""Batch processing of the raw message feed: decoding, profiling, replay and archive merges."""
