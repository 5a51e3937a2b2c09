"""The corpus pipeline on made-up documents whose ids are missing or repeat."""

import random

import corpus_pipeline


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rng = random.Random(3)
    # Made-up texts without common passages.
    a, b, c, d, e, leak = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(6))
    near = d + " more"
    rows = [(1, a), (1, a), (1, a), (1, b), (2, b.upper()), (None, c), (None, c), (None, d), (4, near), (None, e), (5, e), (None, leak), (5, "x " + leak)]
    spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak[:90])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [tuple(r) for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text", "copies").collect()]
    want = [(1, a, 1), (2, b.upper(), 1), (None, c, 1), (4, near, 1), (5, e, 1)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_columns_with_clashing_names(spark):
    # Made-up documents; the first row stands twice.
    rows = [(1, "one text about ships", "a"), (1, "one text about ships", "a"), (2, "another text about trains", "b"), (3, "another text about trains", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'k' as key", "7 as copies")
    kept = corpus_pipeline.distinct_texts(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3] and kept.columns == docs.columns
    mixed = corpus_pipeline.mixed_sources(spark, kept, "")
    assert mixed.columns == ["doc_id", "text", "source", "key", "copies"] and mixed.where("copies < 1 or key <> 'k'").isEmpty()
