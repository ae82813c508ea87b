"""Encoding and decoding through word and piece tables against the tokenizer itself, on made-up texts."""

from pyspark.sql import functions as F

from contrail.llm import tokens

TEXTS = [None, "", " \n ", "It's the engine's 2nd run, isn't it?", "a<|endoftext|>b <|startoftext|> c<|endoftext|>",
         "İstanbul été 𝒳𝒴 \x1cfile\x85sep hard", "word " * 50_000, "same row", "same row",
         " ".join(f"Odd{i}x-{i * 7919}" for i in range(3000))]


def test_ids_and_decoded_text_equal_the_tokenizer(spark):
    definition = tokens.read_definition()
    tokenizer = tokens._load(definition)
    docs = spark.createDataFrame([(i, t, [9]) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids array<int>")
    rows = {r["doc_id"]: r for r in tokens.encode_documents(docs, definition).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == ids
        assert rows[i]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_small_word_table_starts_anew_without_changing_ids():
    import pyarrow as pa

    tokenizer = tokens._load(tokens.read_definition())
    small, large = tokens.WordTable(tokenizer, limit=3), tokens.WordTable(tokenizer)
    for text in ("one two three four", "four five one", "", "six one"):
        assert small.encode(pa.array([text])).to_pylist() == large.encode(pa.array([text])).to_pylist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.encode_documents(docs, tokens.read_definition()).select(F.size("ids")).count() == 0
