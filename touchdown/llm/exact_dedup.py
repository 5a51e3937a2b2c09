"""Exact duplicates by mergeable counting quotient filters.

Every partition summarises the 64-bit fingerprints of its texts in a counting
quotient filter: the high bits of a fingerprint (the quotient) name a run, the
run holds the sorted low bits (the remainders), and each remainder has a count.
Filters are cut by quotient into blocks, and the blocks of all partitions merge
without loss by merging their sorted remainders and adding counts.  Only texts
whose merged count exceeds one are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm.scratch import Scratch, sent_if_small
from touchdown.llm.words import signed, utf8

#: Low bits of a fingerprint kept as its remainder.
REMAINDER_BITS = 32
#: Fingerprints that one merged block holds on average.
BLOCK_ENTRIES = 1 << 17


def build_filter(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Quotients in use, the length of each one's run, the sorted remainders
    of all runs, and their counts."""
    distinct, counts = np.unique(fingerprints, return_counts=True)
    quotients, runs = np.unique(distinct >> np.uint64(REMAINDER_BITS), return_counts=True)
    remainders = (distinct & np.uint64((1 << REMAINDER_BITS) - 1)).astype(np.uint32)
    return quotients.astype(np.uint32), runs.astype(np.uint32), remainders, counts.astype(np.int64)


def filter_entries(quotients: np.ndarray, runs: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    """The fingerprints that a filter holds, in ascending order."""
    return (np.repeat(quotients.astype(np.uint64), runs) << np.uint64(REMAINDER_BITS)) | remainders


def merge_filters(filters: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of several filters and their added counts."""
    entries = np.concatenate([filter_entries(*f[:3]) for f in filters])
    counts = np.concatenate([f[3] for f in filters])
    order = np.argsort(entries, kind="stable")
    entries, counts = entries[order], counts[order]
    starts = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1]])
    return entries[starts], np.add.reduceat(counts, starts)


def _normalised(column: pa.Array) -> pa.Array:
    return pc.ascii_lower(column.fill_null("")).cast(pa.binary())


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = _normalised(batch.column("text")).to_pylist()
        fingerprints = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(signed(fingerprints)), pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
            ["doc_id", "fingerprint", "text_sha256"],
        )


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _normalised(batch.column("text"))], ["doc_id", "bytes"])


def _partition_filters(blocks: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if not parts:
            return
        quotients, runs, remainders, counts = build_filter(np.concatenate(parts))
        block = (quotients.astype(np.uint64) * np.uint64(blocks)) >> np.uint64(64 - REMAINDER_BITS)
        cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True]) if len(block) else np.zeros(1, int)
        ends = np.r_[0, np.cumsum(runs, dtype=np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            lo, hi = ends[a], ends[b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(block[a])], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in (quotients[a:b], runs[a:b], remainders[lo:hi], counts[lo:hi]))],
                ["block", "quotients", "runs", "remainders", "counts"],
            )

    return build


def _repeated(table: pa.Table) -> pa.Table:
    kinds = {"quotients": np.uint32, "runs": np.uint32, "remainders": np.uint32, "counts": np.int64}
    filters = [tuple(np.frombuffer(row[k], t) for k, t in kinds.items()) for row in table.to_pylist()]
    entries, counts = merge_filters(filters)
    return pa.table({"fingerprint": signed(entries[counts > 1])})


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row of ``docs`` to its group of equal texts.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty.  Returns doc_id, keep_id (largest id of the group), group_size,
    kept and text_sha256 (of the normalised text), one row per input row.
    Repeated rows count as copies; of rows that share the largest id, each is
    marked kept.  An empty table gives no rows.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    digests = scratch.keep("digests", rows.mapInArrow(_digest, "doc_id bigint, fingerprint bigint, text_sha256 string"))
    blocks = digests.count() // BLOCK_ENTRIES + 1
    filters = digests.select("fingerprint").mapInArrow(
        _partition_filters(blocks), "block bigint, quotients binary, runs binary, remainders binary, counts binary"
    )
    repeated = filters.groupBy("block").applyInArrow(_repeated, "fingerprint bigint")
    suspects = scratch.keep("suspects", digests.join(repeated, "fingerprint", "left_semi").select("doc_id"))
    same_bytes = (
        rows.join(sent_if_small(suspects, suspects.count()), "doc_id", "left_semi")
        .mapInArrow(_lower, "doc_id bigint, bytes binary")
        .groupBy("bytes")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("bytes", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    groups = scratch.keep("groups", same_bytes)
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("keep_id").isNull() | (F.col("keep_id") == F.col("doc_id"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of one another, and which copy stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
