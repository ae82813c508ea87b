"""Tokenizer alignment against a plain restatement on made-up texts."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from contrail.llm.alignment import PIECE_VOCABULARY, align_tokenizers
from contrail.llm.pair_index import PairIndex
from contrail.llm.vocabulary import BYTE_VOCABULARY, read_vocabulary

TEXTS = [None, "", " ", "a", "The engine's 1234567 parts, rebuilt.", "The engine's 1234567 parts, rebuilt.", "tabs\t\tand \n\n lines  ", "\n\nfirst",
         "été 漢字 😀 ½ <|endoftext|> <s> <0x41>", "changed ▁ by the second", "x\x00y\x1cz !\x1c", "\xa0odd　spaces\x85 here  x", "unseen" * 300,
         "  ".join(f"w{i * 7919}" for i in range(300)), "   ", "if (a);\r\n{b};\r", "c;\r d \r e"]


def by_hand(first: bytes, second: bytes) -> list[tuple]:
    a, b = Tokenizer.from_str(first.decode()), sentencepiece.SentencePieceProcessor(model_proto=second)
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}
    texts = []
    for text in TEXTS:
        of_a = [(i, bytes(table[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)] if text else []
        whole = (" " + text).encode() if text else b""
        groups, at_a, at_b = [], 0, 0
        if whole and b"".join(t for _, t in of_a) == whole == b"".join(t for _, t in of_b):
            left, right = [], []
            while of_a or of_b:
                if at_a <= at_b and of_a:
                    at_a += len(of_a[0][1])
                    left.append(of_a.pop(0)[0])
                else:
                    at_b += len(of_b[0][1])
                    right.append(of_b.pop(0)[0])
                if at_a == at_b and right:
                    groups.append((left, right))
                    left, right = [], []
        texts.append(groups)
    counts = Counter(p for groups in texts for p in {(x, y) for left, right in groups for x in left for y in right})
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = []
    for groups in texts:
        links = [(x, y) for left, right in groups for x in left for y in right]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                     sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), sha256(written.encode()).hexdigest() if groups else ""))
    return rows


@pytest.mark.parametrize("table_pairs", [10 ** 6, 400])
def test_alignment_equals_plain_restatement(spark, table_pairs):
    first, second = read_vocabulary(BYTE_VOCABULARY), read_vocabulary(PIECE_VOCABULARY)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(4, TEXTS[0], "x")], "doc_id long, text string, found string")
    rows = align_tokenizers(docs, first, second, table_pairs).collect()
    expected = [(i, *r) for i, r in enumerate(by_hand(first, second))] + [(4, 0, 0, 0, 0, 0, 0, "")]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, read_vocabulary(BYTE_VOCABULARY), read_vocabulary(PIECE_VOCABULARY)).count() == 0


def test_places_are_distinct_and_gapless():
    keys = np.unique(np.random.default_rng(2).integers(0, 10 ** 9, 50_000))
    index = PairIndex(keys[::2])
    assert np.array_equal(np.sort(index.slots(keys[::2])), np.arange(len(keys[::2])))
    assert (index.slots(keys[1::2]) == -1).all() and len(PairIndex(keys[:0]).slots(keys)) == len(keys)
