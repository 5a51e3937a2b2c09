"""Key filters, and what the near-duplicate join keeps on disk, on made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from touchdown.llm.key_filter import key_filter, may_hold
from touchdown.llm.scratch import Scratch
from touchdown.llm import similarity_join


def test_filter_holds_back_no_key(spark):
    rng = np.random.default_rng(5)
    once, twice = (rng.integers(-(2**63), 2**63 - 1, 3000) for _ in range(2))
    rows = [(k,) for k in [*once.tolist(), *twice.tolist() * 2, None]]
    keys = spark.createDataFrame(rows, "key long").repartition(7)
    assert may_hold(key_filter(keys, len(rows)), np.r_[once, twice]).all()
    repeated = key_filter(keys, len(rows), repeated=True)
    assert may_hold(repeated, twice).all() and may_hold(repeated, once).mean() < 0.2
    lists = keys.select(F.array("key").alias("key"))
    assert (key_filter(lists, len(rows), repeated=True) == repeated).all()
    assert not key_filter(keys.where("false"), 0).any()


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffled():
        tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {b.toString() for b in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(tracker.getAllBlocks()) if b.isShuffle()}

    before = shuffled()
    table = Scratch(spark, "test").keep("counts", spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    assert not shuffled() - before and table.count() == 10


def test_shingles_of_one_text_are_not_sorted(spark, monkeypatch):
    # Made-up texts: two alike, the others without common passages.
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(200)) for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(texts), (100, texts[0] + " more")], "doc_id long, text string")
    rows, keep = {}, Scratch.keep

    def counted(self, name, df):
        kept = keep(self, name, df)
        rows[name] = kept.count()
        return kept

    monkeypatch.setattr(Scratch, "keep", counted)
    got = {r.doc_id: r.component_id for r in similarity_join.near_duplicate_classes(docs).collect()}
    assert got == {i: i % 100 for i in range(101)}
    # Some 40 shingles stand in each prefix, 4,000 in all.
    assert rows["met"] < 1000
