"""Remove long byte strings that stand more than once in a corpus.

Every string of ``window`` bytes has an anchor: of the shorter runs of bytes in
it, the one with the smallest hash.  Equal strings have equal anchors, so a text
falls into segments of neighbouring strings with one anchor, and only segments
with the same anchor need to be compared.  Equal segments are found by their
hashes.  Segments that differ go, anchor by anchor, into shards of bounded size;
a shard's suffix array, sorted by induction, and its common prefixes show which
strings in it start more than once.

A passage in many documents has as many different segments at its edges.  An
anchor with more of them than a shard should hold has its strings compared one by
one, by hash, in a plain aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm.scratch import Scratch
from touchdown.llm.suffix_arrays import common_prefixes, suffix_array
from touchdown.llm.words import signed, utf8

#: Bytes of the runs that can be anchors, for strings of 200 bytes.
ANCHOR_BYTES = 64
#: String starts that are cut into segments at once.
STEP = 1 << 20
#: Bytes of text in a shard, and different segments that one anchor may bring to it.
SHARD_BYTES, CROWD = 1 << 20, 2000
#: No UTF-8 text holds this byte.
GAP = b"\xff"

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)])


class Segments:
    """Cuts texts into segments of strings that share their anchor."""

    def __init__(self, window: int, anchor: int, step: int):
        self.window, self.anchor, self.step = window, anchor, step
        self.up = _powers(_BASE, step + window)
        self.down = _powers(pow(_BASE, -1, 1 << 64), step + window)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash of every run of ``anchor`` bytes, by start."""
        sums = np.r_[np.uint64(0), np.cumsum(_LETTERS[data] * self.up[: len(data)])]
        count = len(data) - self.anchor + 1
        found = (sums[self.anchor :] - sums[:-self.anchor]) * self.down[:count]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xFF51AFD7ED558CCD)
        return found ^ (found >> np.uint64(29))

    def anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Place of every string's anchor; of equal hashes, the first."""
        bits = np.uint64((1 << int(self.step + self.window).bit_length()) - 1)
        keys = (hashes & ~bits) | np.arange(len(hashes), dtype=np.uint64)
        width = self.window - self.anchor + 1
        filled = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
        filled[: len(keys)] = keys
        blocks = filled.reshape(-1, width)
        upto = np.minimum.accumulate(blocks, axis=1).ravel()
        onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(keys) - width + 1
        return (np.minimum(onward[:count], upto[width - 1 : width - 1 + count]) & bits).astype(np.int64)

    def cut(self, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Start, length and anchor of all segments of texts that lie one behind
        the other and end at ``ends``."""
        for at in range(0, len(data) - self.window + 1, self.step):
            part = data[at : at + self.step + self.window - 1]
            hashes = self.hashes(part)
            anchor = self.anchors(hashes)
            whole = np.ones(len(anchor), bool)
            for end in ends[(ends > at) & (ends < at + len(part))] - at:
                whole[max(0, end - self.window + 1) : end] = False
            turn = np.r_[True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]), True]
            first, last = np.flatnonzero(turn[:-1] & whole), np.flatnonzero(turn[1:] & whole)
            yield at + first, last - first + self.window, hashes[anchor[first]]


def _segments(window: int, anchor: int, step: int):
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Segments(window, anchor, step)
        for batch in batches:
            texts = utf8(batch.column("text")).to_pylist()
            keys, data = batch.column("key").to_numpy(), b"".join(texts)
            ends, view = np.cumsum([len(t) for t in texts], dtype=np.int64), memoryview(data)
            for start, length, found in cutter.cut(np.frombuffer(data, np.uint8), ends):
                row = np.searchsorted(ends, start, "right")
                content = [xxhash.xxh3_64_intdigest(view[s : s + n]) for s, n in zip(start.tolist(), length.tolist())]
                within = start - np.r_[0, ends][row]
                columns = [keys[row], within, length.astype(np.int32), signed(found), signed(np.array(content, np.uint64))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "length", "anchor", "content"])

    return segments


def repeated_strings(segments: list[bytes], window: int) -> list[np.ndarray]:
    """For each segment, where strings of ``window`` bytes start that also start
    elsewhere in these segments."""
    text = np.frombuffer(GAP.join(segments) + GAP, np.uint8)
    array = suffix_array(text)
    close = common_prefixes(text, array)[array] >= window
    repeated = np.zeros(len(text), bool)
    repeated[array] = close | np.r_[close[1:], False]
    starts = np.cumsum([0, *(len(s) + 1 for s in segments)])
    return [np.flatnonzero(repeated[a : a + max(0, len(s) - window + 1)]) for a, s in zip(starts, segments)]


def _compare(window: int):
    def compare(table: pa.Table) -> pa.Table:
        found = repeated_strings(table.column("piece").to_pylist(), window)
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        at = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64)
        # Neighbouring starts as one span.
        new = np.r_[True, (rows[1:] != rows[:-1]) | (at[1:] != at[:-1] + 1)][: len(at)]
        first, last = np.flatnonzero(new), np.flatnonzero(np.r_[new[1:], True][: len(at)])
        start = table.column("start").to_numpy()[rows[first]]
        return pa.table({"key": table.column("key").to_numpy()[rows[first]], "lo": start + at[first], "hi": start + at[last] + window})

    return compare


def _strings(window: int):
    """Every string of a segment, by two hashes that together have 128 bits."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, piece in zip(*(batch.column(c).to_pylist() for c in ("key", "start", "piece"))):
                view = memoryview(piece)
                found = [xxhash.xxh3_128_digest(view[i : i + window]) for i in range(len(piece) - window + 1)]
                lo = np.arange(len(found)) + start
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), key)), pa.array(lo), pa.array(found, pa.binary())], ["key", "lo", "string"])

    return strings


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(utf8(batch.column("text")).to_pylist(), batch.column("spans").to_pylist()):
            kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
            for span in sorted((s["lo"], s["hi"]) for s in spans or []):
                if span[0] > at or not runs:
                    kept.update(text[at : span[0]])
                    runs += 1
                    at = span[0]
                removed += max(0, span[1] - at)
                at = max(at, span[1])
            kept.update(text[at:])
            rows.append((len(text), removed, runs, kept.hexdigest()))
        columns = zip(*rows) if rows else [[]] * 4
        kinds = [pa.int64()] * 3 + [pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )


def without_repeated_bytes(docs: DataFrame, window: int = 200, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that starts more
    than once in the texts of ``docs``.

    Strings lie within one text and are judged on the texts as they came, so all
    copies of a passage go, and they may overlap.  Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept_sha256 (of the bytes that
    are left), one row per row of ``docs``.  Null texts count as empty; texts
    shorter than ``window`` stay whole; repeated rows are copies of one another;
    an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "bytes")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    segments = scratch.keep("segments", texts.mapInArrow(_segments(window, anchor, STEP), "key bigint, start bigint, length int, anchor bigint, content bigint"))

    seen = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
    # Written first, so that Spark can split the segments of a common anchor over many tasks.
    several = scratch.keep("several", seen.where("times > 1").select("anchor", (F.col("low") == F.col("high")).alias("alike")))
    met = scratch.keep("met", segments.join(several, "anchor"))
    scratch.drop("segments")
    span = ["key", F.col("start").alias("lo"), (F.col("start") + F.col("length")).alias("hi")]
    alike = met.where("alike").select(*span)

    # One of each kind of segment; kinds that stand more than once are repeated as a whole.
    unlike = met.where(~F.col("alike"))
    kinds = unlike.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "start", "length")).alias("one"))
    kinds = scratch.keep("kinds", kinds.select("anchor", "content", "times", "one.*"))
    again = unlike.join(kinds.where("times > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(*span)
    crowds = kinds.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowded"))
    wanted = kinds.join(crowds, "anchor", "left").select("key", "start", "length", "anchor", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    piece = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("length")).alias("piece")
    pieces = scratch.keep("pieces", texts.select("key", "text").join(wanted, "key").select("key", "start", "anchor", "crowded", piece))

    sizes = pieces.where(~F.col("crowded")).agg(F.sum(F.length("piece"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(sizes // SHARD_BYTES + 1)).alias("shard")
    compared = pieces.where(~F.col("crowded")).select("key", "start", "piece", shard).groupBy("shard").applyInArrow(_compare(window), "key bigint, lo bigint, hi bigint")
    strings = pieces.where("crowded").select("key", "start", "piece").distinct().mapInArrow(_strings(window), "key bigint, lo bigint, string binary")
    strings = scratch.keep("strings", strings)
    common = strings.groupBy("string").count().where("count > 1").select("string")
    single = strings.join(common, "string", "left_semi").select("key", "lo", (F.col("lo") + window).alias("hi"))

    spans = alike.unionAll(again).unionAll(compared).unionAll(single).groupBy("key").agg(F.collect_set(F.struct("lo", "hi")).alias("spans"))
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )


def document_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the documents without byte strings that repeat."""
    return without_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
