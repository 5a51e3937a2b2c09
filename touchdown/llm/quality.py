"""Graded text quality by ordinal cumulative-link regression.

One weight vector over hashed text features is shared by all grades; ordered
thresholds cut its score into grades, so that P(grade >= k) is the logistic of
the score less the k-th threshold.  The features are the shapes of a text's
words (letter case, digits and marks, with runs shortened) and words that only
repeat the one before, as shares of all words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm.words import utf8

#: Hashed features.
DIMENSIONS = 1 << 12
#: Rated documents that the model is fitted on, at most; chosen by hash of the id.
MAX_RATED = 20_000
FIT_STEPS, STEP_SIZE, PENALTY = 400, 0.1, 1e-4

_SHAPE = bytes(
    32 if b in b" \t\n\r\x0b\x0c" else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if b >= 128 or 97 <= b <= 122 else b for b in range(256)
)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's hashed features."""
    shape = np.frombuffer(text.translate(_SHAPE), np.uint8)
    if len(shape):
        shape = shape[np.r_[True, shape[1:] != shape[:-1]]]
    counts = Counter(shape.tobytes().split())
    total = sum(counts.values())
    words = text.split()
    if again := sum(map(eq, words, words[1:])):
        counts[b"repeats the word before"] = again
    places = np.array([xxhash.xxh3_64_intdigest(s) % DIMENSIONS for s in counts], np.int32)
    return places, np.sqrt(np.array(list(counts.values()), float) / max(total, 1))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds (grades - 1 of them), by gradient steps
    on the likelihood of every cumulative split."""
    weights, thresholds = np.zeros(DIMENSIONS), np.linspace(-0.5, 0.5, grades - 1)
    if not rows:
        return weights, thresholds
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    place, value = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
    above = np.array([r[2] for r in rows])[:, None] > np.arange(grades - 1)
    mean = [np.zeros(DIMENSIONS), np.zeros(grades - 1)]
    square = [np.zeros(DIMENSIONS), np.zeros(grades - 1)]
    for step in range(1, FIT_STEPS + 1):
        score = np.bincount(row, weights[place] * value, len(rows))
        error = 1 / (1 + np.exp(thresholds - score[:, None])) - above
        slopes = (
            np.bincount(place, error.sum(1)[row] * value, DIMENSIONS) / len(rows) + PENALTY * weights,
            -error.mean(0),
        )
        for i, (target, slope) in enumerate(zip((weights, thresholds), slopes)):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            target -= STEP_SIZE * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
        thresholds.sort()
    return weights, thresholds


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(t.as_py()) for t in utf8(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p.tobytes() for p, _ in found], pa.binary()), pa.array([v.tobytes() for _, v in found], pa.binary()), batch.column("grade")],
            ["places", "values", "grade"],
        )


def _grade(weights: np.ndarray, thresholds: np.ndarray):
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.array([weights[p] @ v for p, v in (features(t.as_py()) for t in utf8(batch.column("text")))])
            tails = 1 / (1 + np.exp(thresholds - score[:, None])) if len(score) else np.empty((0, len(thresholds)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tails.sum(1)), pa.array(list(tails), pa.list_(pa.float64()))], ["doc_id", "expected_grade", "at_least"]
            )

    return grade


def graded(docs: DataFrame, ratings: DataFrame, grades: int = 3) -> DataFrame:
    """Expected grade (0 to grades - 1) of every document, and at_least: the
    probabilities of reaching grade 1, 2 and so on.

    ``ratings`` has doc_id and grade; null grades are ignored, and of several
    the lowest counts.  Null and empty texts have no features and are graded by
    the thresholds alone, as everything is when there are no ratings.  Returns
    one row per row of ``docs``; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rated = (
        ratings.where("grade is not null and doc_id is not null")
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min(F.col("grade").cast("int")).alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_RATED)
    )
    rows = texts.join(F.broadcast(rated), "doc_id").select("text", "grade").mapInArrow(_describe, "places binary, values binary, grade int").collect()
    sample = sorted((bytes(r.places), bytes(r["values"]), r.grade) for r in rows)
    weights, thresholds = fit([(np.frombuffer(p, np.int32), np.frombuffer(v), g) for p, v, g in sample], grades)
    return texts.mapInArrow(_grade(weights, thresholds), "doc_id bigint, expected_grade double, at_least array<double>")


def ratings(labels: DataFrame) -> DataFrame:
    """Labels as grades: 0 poor, 1 well written but toxic, 2 well written."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Quality grade of every document and whether it is good enough to keep."""
    found = graded(spark.read.parquet(f"{folder}/documents.parquet"), ratings(spark.read.parquet(f"{folder}/labels.parquet")))
    return found.withColumn("keep", F.col("at_least")[0] >= 0.5)
