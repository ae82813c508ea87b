"""Byte-level vocabularies: ids of whole texts, and the bytes that each id stands for."""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

BYTE_VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies of this family cut a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteVocabulary:
    """Encodes texts as the ``tokenizers`` library does with the same file, several times faster.

    With ``special``, the strings of special tokens in a text become those tokens; without,
    they are ordinary text. ``sizes`` holds the number of bytes of every id.
    """

    def __init__(self, definition: bytes, special: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
        content = json.loads(definition)
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._special = special
        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in added}
        self._fast = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added if special else {})
        self._exact = Tokenizer.from_str(definition.decode())
        self._exact.no_truncation()
        self._exact.no_padding()
        self._exact.encode_special_tokens = not special
        self.sizes = np.zeros(max([*ranks.values(), *added.values()]) + 1, np.int64)
        for piece, i in [*ranks.items(), *((c.encode(), i) for c, i in added.items())]:
            self.sizes[i] = len(piece)

    def encode(self, text: str) -> list[int]:
        try:
            return self._fast.encode(text, allowed_special="all") if self._special else self._fast.encode_ordinary(text)
        except ValueError:  # a run of white space too long for its pattern matcher
            return self._exact.encode(text, add_special_tokens=False).ids


@cache
def byte_vocabulary(definition: bytes, special: bool) -> ByteVocabulary:
    """One vocabulary for all tasks that a Python worker runs."""
    return ByteVocabulary(definition, special)
