"""Byte-pair encoding, decoding and token counts."""
