"""Operators that prepare text corpora for training: filtering, deduplication, scrubbing and encoding."""
