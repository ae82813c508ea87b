"""The corpus pipeline end to end on the odd rows of a small made-up table."""

import corpus_pipeline
from contrail.llm import tokens


def test_pipeline_keeps_one_clean_copy_and_encodes_it(spark, tmp_path):
    clean = " ".join(f"word{i} goes" for i in range(60))
    leaked = " ".join(f"item{i}" for i in range(20))
    rows = [(1, clean + " mail a@b.example"), (2, clean + " mail a@b.example"), (3, None), (4, ""), (5, "too short"),
            (6, leaked + " " + " ".join(f"other{i}" for i in range(80)))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [r["doc_id"] for r in found] == [1] and found[0]["n_tokens"] > 120
    tokenizer = tokens._load(tokens.read_definition())
    assert found[0]["decoded"] == tokenizer.decode(found[0]["ids"], skip_special_tokens=False)
