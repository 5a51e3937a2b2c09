"""Exact integer k-means with a pivot table (LAESA) that spares distances.

Every vector's distance to a few fixed pivots is computed once and stored beside
it.  By the triangle inequality, the distances of a vector and a centroid to the
same pivot differ by at most the distance between the two.  So in every round
the table alone rules out most centroids; those that it leaves get exact integer
distances.  Components are integers, so sums, centroids and ties do not depend
on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm.scratch import Scratch

#: Pivots per vector, and the vectors among which they are chosen.
PIVOTS, PIVOT_CHOICE = 8, 256
#: Integer components beyond this could make a squared distance exceed a long.
MOST = 1 << 27


@dataclass(frozen=True)
class Centroids:
    """Integer centroids and their distances to the pivots."""

    points: np.ndarray
    to_pivots: np.ndarray


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every point to every pivot."""
    return np.stack([np.sqrt(((points - p) ** 2).sum(axis=1).astype(np.float64)) for p in pivots], axis=1)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of every point's nearest centroid (ties: the
    smaller number), and how many distances that took.

    Centroids are tried in the order of their lower bounds, and a point is
    settled once the next bound exceeds its best distance."""
    bounds = np.zeros((len(points), len(centroids.points)))
    for pivot in range(to_pivots.shape[1]):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - centroids.to_pivots[None, :, pivot]), out=bounds)
    # Roots are rounded, so a bound may be too high by this much.
    bounds -= 1e-9 * (1 + to_pivots.max(initial=0) + centroids.to_pivots.max(initial=0))
    order = np.argsort(bounds, axis=1, kind="stable")
    best, label = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    rows, spent = np.arange(len(points)), 0
    for place in range(len(centroids.points)):
        candidate = order[rows, place]
        open_ = np.maximum(bounds[rows, candidate], 0) ** 2 <= best[rows]
        rows, candidate = rows[open_], candidate[open_]
        if not len(rows):
            break
        spent += len(rows)
        found = ((points[rows] - centroids.points[candidate]) ** 2).sum(axis=1)
        closer = (found < best[rows]) | ((found == best[rows]) & (candidate < label[rows]))
        best[rows[closer]], label[rows[closer]] = found[closer], candidate[closer]
    return label, best, spent


def _integers(dims: int, scale: int):
    """Usable vectors as integer components."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right_size = pc.fill_null(pc.equal(pc.list_value_length(batch.column("vector")), dims), False)
            ids, vectors = batch.column("vec_id").filter(right_size), batch.column("vector").filter(right_size)
            values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
            values = np.floor(values * scale)
            usable = (np.abs(values) < MOST).all(axis=1)
            packed = values[usable].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids.filter(pa.array(usable, pa.bool_())), pa.array([v.tobytes() for v in packed], pa.binary())], ["vec_id", "point"]
            )

    return convert


def _unpack(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _with_pivots(pivots: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(_unpack(batch.column("point"), np.int32, pivots.shape[1]).astype(np.int64), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([d.tobytes() for d in found], pa.binary())], ["vec_id", "point", "to_pivots"])

    return measure


def _read(batch: pa.RecordBatch, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    points = _unpack(batch.column("point"), np.int32, centroids.points.shape[1]).astype(np.int64)
    return points, _unpack(batch.column("to_pivots"), np.float64, centroids.to_pivots.shape[1])


def _cluster_sums(centroids: Centroids):
    """Per task and cluster: members, sum of distances, and sums of components."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dims = centroids.points.shape
        totals = np.zeros((k, dims + 2), np.int64)
        for batch in batches:
            points, to_pivots = _read(batch, centroids)
            label, distance, _ = nearest(points, to_pivots, centroids)
            for c in np.unique(label):
                members = label == c
                totals[c] += np.r_[members.sum(), distance[members].sum(), points[members].sum(axis=0)]
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used].tolist(), pa.list_(pa.int64()))], ["cluster", "totals"])

    return add_up


def _totals(table: DataFrame, centroids: Centroids) -> dict[int, list[int]]:
    """Exact totals of every cluster: one number per cluster and component."""
    partial = table.mapInArrow(_cluster_sums(centroids), "cluster int, totals array<bigint>")
    places = partial.select("cluster", F.posexplode("totals").alias("place", "value"))
    sums = places.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(19,0)")).alias("total")).collect()
    found: dict[int, list[int]] = {}
    for row in sorted(sums, key=lambda r: (r.cluster, r.place)):
        found.setdefault(row.cluster, []).append(int(row.total))
    return found


def _spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` points, each as far as possible from those chosen before it."""
    chosen = [0]
    far = np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        far = np.minimum(far, distances(points, points[chosen[-1]][None])[:, 0])
        chosen.append(int(far.argmax()))
    return points[chosen]


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Assign every usable vector to one of ``k`` centroids after ``rounds`` rounds.

    A component x counts as floor(``scale`` * x).  The first centroids are the
    ``k`` vectors whose ids, written after the seed, have the smallest sha256;
    each round moves every centroid that has vectors to their mean, rounded down.
    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256, one row per usable vector.

    Vectors are left out if null, of another length than ``dims``, or with a
    component that is null, not finite, or 2^27 / ``scale`` or more in size.
    Repeated rows count as vectors of their own, a null id reads as "null",
    fewer vectors than ``k`` give as many centroids, and an empty table gives
    no rows.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "centroids")
    schema = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = rows.mapInArrow(_integers(dims, scale), "vec_id bigint, point binary")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    first = usable.orderBy(rank, "point").limit(max(k, PIVOT_CHOICE)).collect()
    if not first:
        return spark.createDataFrame([], schema)
    start = np.array([np.frombuffer(r.point, np.int32) for r in first], np.int64)
    pivots = _spread_out(start, PIVOTS)
    table = scratch.keep("table", usable.mapInArrow(_with_pivots(pivots), "vec_id bigint, point binary, to_pivots binary"))

    points, left = start[:k], rounds
    while True:
        final = Centroids(points, distances(points, pivots))
        totals = _totals(table, final)
        moved = points.copy()
        for c, (members, _, *sums) in totals.items():
            moved[c] = [s // members for s in sums]
        if not left or (moved == points).all():
            break  # Once nothing moves, no later round would change anything.
        points, left = moved, left - 1
    inertia = {c: total[1] for c, total in totals.items()}
    names = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, distance, _ = nearest(*_read(batch, final), final)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"), pa.array(label, pa.int32()), pa.array(distance),
                    pa.array([inertia[c] for c in label.tolist()], pa.int64()),
                    pa.array([sum(inertia.values())] * len(label), pa.int64()), pa.array([names[c] for c in label.tolist()], pa.string()),
                ],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
            )

    return table.mapInArrow(assign, schema)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings lie together, in eight clusters."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
