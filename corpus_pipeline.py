"""Prepare a corpus for training: drop poor texts, exact and near copies and
benchmark leaks, then mix the sources to their target weights.

Every stage is a function of the session, the documents that the stage before
it kept, and the folder of the other tables.  All but the last return documents
with their columns unchanged; the last adds how often each is to be taken.
Null and empty texts are graded like any other, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm import decontamination, exact_dedup, mixing, quality, similarity_join
from touchdown.llm.scratch import Scratch, sent_if_small


def _key() -> Column:
    """Tells documents apart whose id is missing or stands for several texts;
    only rows with the same id and text share it."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts and sources of ``docs``, with the key in place of the id."""
    return docs.select(_key().alias("doc_id"), "text", "source")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose key is the doc_id of a row of ``dropped``.

    The keys are written first: once counted, they can go to the texts, which
    would otherwise all be shuffled to meet them."""
    keys = Scratch(docs.sparkSession, "dropped").keep("keys", dropped.select(F.col("doc_id").alias("dropped_key")).distinct())
    return docs.join(sent_if_small(keys, keys.count()), _key() == F.col("dropped_key"), "left_anti")


def _surplus(docs: DataFrame, copies: DataFrame, best: Column) -> DataFrame:
    """Keys of all documents of each group but the one that ``best`` picks by id.

    ``copies`` has the key of every member but one as doc_id, and the key of
    that one as first."""
    copies = Scratch(docs.sparkSession, "groups").keep("copies", copies.distinct())
    members = copies.unionAll(copies.select("first", "first")).distinct()
    ids = docs.select(_key().alias("doc_id"), F.col("doc_id").alias("id")).distinct()
    chosen = members.join(ids, "doc_id").groupBy("first").agg(best.alias("best")).select("best.doc_id")
    return members.join(chosen, "doc_id", "left_anti")


def well_written(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier well written than not."""
    ratings = quality.ratings(spark.read.parquet(f"{folder}/labels.parquet"))
    ratings = docs.select("doc_id", _key().alias("key")).join(ratings, "doc_id").select(F.col("key").alias("doc_id"), "grade")
    return _without(docs, quality.graded(_keyed(docs), ratings).where(F.col("at_least")[0] < 0.5))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id,
    and one row of it."""
    groups = exact_dedup.exact_duplicates(_keyed(docs)).where("group_size > 1")
    copies = groups.where(~F.col("kept")).select("doc_id", F.col("keep_id").alias("first"))
    left = _without(docs, _surplus(docs, copies, F.max(F.struct("id", "doc_id"))))
    repeated = Scratch(spark, "rows").keep("repeated", groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    rows = left.join(repeated.select(F.col("doc_id").alias("repeated_key")), _key() == F.col("repeated_key"), "left_semi")
    once = rows.withColumn("row_key", _key()).dropDuplicates(["row_key"]).select(docs.columns)
    return _without(left, repeated).unionAll(once)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    classes = similarity_join.near_duplicate_classes(_keyed(docs)).where("doc_id <> component_id")
    copies = classes.select("doc_id", F.col("component_id").alias("first"))
    return _without(docs, _surplus(docs, copies, F.min(F.struct(F.isnull("id"), "id", "doc_id"))))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.contaminated(_keyed(docs), spark.read.parquet(f"{folder}/benchmark.parquet")))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix and the number of copies to take of each, which
    replaces a column of that name."""
    mixed, _ = mixing.mix(Scratch(spark, "mix").keep("sizes", mixing.with_size(_keyed(docs))))
    taken = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("taken_key")).agg(F.max("copies").alias("times_taken"))
    return docs.join(taken, _key() == F.col("taken_key")).select(*(c for c in docs.columns if c != "copies"), F.col("times_taken").alias("copies"))


STAGES = [
    ("quality", well_written),
    ("exact copies", distinct_texts),
    ("near copies", dissimilar_texts),
    ("benchmark leaks", without_benchmarks),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is
    written before the next one starts."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(str(number), stage(spark, docs, folder))
        if number:
            scratch.drop(str(number - 1))
    return docs
