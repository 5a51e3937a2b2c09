import random
from collections import Counter

from tests.conftest import data_dir
from touchdown.llm import toxicity


def test_long_words_are_read():
    # A made-up insult, stretched and disguised, and a made-up address.
    address = "http://example.org/a-long-path-to-some-page/1"
    assert toxicity.restored_words(f"1d1{'o' * 40}t {address}", str) == {"1d1ooot", address}


def test_toxic_texts_count_beside_clean_ones_with_the_same_passage(spark):
    # Made-up texts: every toxic one repeats a clean one with a smaller id.
    rng = random.Random(2)
    clean = [" ".join("".join(rng.choices("aeiourstln", k=6)) for _ in range(30)) for _ in range(200)]
    texts = clean + [f"{t} idiot" for t in clean[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(240)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, labels).collect()}
    assert all((scores[i] >= toxicity.TOXIC_FROM) == (i >= 200) for i in scores)


def test_texts_with_labels_never_seen(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    counts = Counter((r.toxic, r.predicted) for r in scored.select("toxic", "predicted").collect())
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 1] <= 0.02 * (counts[0, 1] + counts[0, 0])


def test_few_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, 0), (2, None)]):
        scores = toxicity.toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
        assert len(scores) == 3 and all(0 <= r.score <= 1 for r in scores)
