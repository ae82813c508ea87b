"""Cutting Arrow batches of texts into pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from a piece to stay in the processor's caches.
PIECE_BYTES = 1_000_000


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes, one text at least; null texts become empty."""
    filled = pc.fill_null(texts, "")
    sizes = pc.binary_length(filled).to_pylist()
    begin = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield filled.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < len(filled):
        yield filled.slice(begin)
