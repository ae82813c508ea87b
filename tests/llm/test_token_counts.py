"""Token counts of texts cut into small chunks against the tokenizer on whole texts, all made up."""

import random

from tokenizers import Tokenizer

from contrail.llm.token_counts import count_tokens
from contrail.llm.vocabulary import BYTE_VOCABULARY, read_vocabulary


def test_spliced_counts_equal_the_tokenizer_on_whole_texts(spark):
    definition = read_vocabulary(BYTE_VOCABULARY)
    tokenizer = Tokenizer.from_str(definition.decode())
    dice = random.Random(5)
    signs = ["<|endoftext|>", "'re", "'", "!'s", "  ", " \n", "\t\t", "été", "漢字", "9", "12345", "x", " word", "\x1c", "_", "😀"]
    texts = [None, "", " ", "short one", "same row", "same row", "a" * 3000, " " * 3000, "word " * 900, "one " + "漢" * 2500 + " two",
             "<|endoftext|>" * 200, *("".join(dice.choices(signs, k=dice.randrange(1200))) for _ in range(60)),
             *("".join(dice.choices(signs, k=40)) * 40 for _ in range(20))]
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    rows = count_tokens(docs, definition, limit=300, chunk=256, overlap=64).collect()
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    expected = [(i if i % 9 else -1, len((t or "").encode()), n, n > 300) for i, (t, n) in enumerate(zip(texts, sizes))]
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], *r[1:]) for r in rows) == sorted(expected)


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary(BYTE_VOCABULARY)).count() == 0
