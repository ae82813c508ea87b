"""Scalar column expressions (typing, decoding, calendar parts, labels)."""
