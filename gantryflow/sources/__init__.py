"""Readers for stored tables, message streams and delivered text files, all with explicit schemas."""
