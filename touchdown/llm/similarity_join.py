"""Near-duplicate classes by an n-gram Jaccard join with adaptive prefixes.

A text is its set of word shingles.  In one order of all shingles, rare ones
first, two sets that are similar enough must share a shingle in their prefixes,
and if both prefixes are made longer by m - 1 places, m of them.  Documents
whose prefixes promise many candidates get longer prefixes and must share
accordingly more before their sets are compared.

Links are transitive in the result, so pairs that are already in one class are
never compared.  Each shared shingle first links its documents to a few leaders,
those with the fewest rarer shingles; the classes found so far then leave fewer pairs for the next round,
which takes many times as many leaders, until no pair is left.  Most shingles
stand in one set only; a filter drops them before anything is sorted by shingle,
and another finds the texts whose whole sets are to be compared, so that no text
is copied or moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchdown.llm.key_filter import key_filter, may_hold
from touchdown.llm.scratch import Scratch, sent_if_small
from touchdown.llm.words import ngram_hashes, signed, utf8, word_hashes

#: Cells of the table that estimates how common a shingle is, as a power of 2.
SKETCH_BITS = 20
#: Cells that are added up together.
SKETCH_PART = 1 << 16
#: Partial tables that one task adds up.
SKETCH_FAN_IN = 64
#: Leaders per shared shingle in the first round, and their growth per round.
LEADERS, GROWTH = 4, 16
#: Levels that order the members of a bucket, per set.
LEVELS = 200
#: Expected candidates above which a prefix gets longer, and the most places it gains.
CROWDED, MOST_EXTRA = 2, 24


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words, A-Z lower-cased; of a
    shorter text, the one of all its words."""
    hashes = word_hashes(text.lower().split())
    if not len(hashes):
        return np.empty(0, np.uint64)
    return np.unique(ngram_hashes(hashes, min(n, len(hashes))))


def least_shared(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a similar set must share with one of this size."""
    return -(-size * percent // 100)


def _profile(n: int):
    """Size and identity of every document's set, and the partition's counts of
    shingles by sketch cell."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "node", "part", "counts"]
        cells = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            sets = [shingles(t.as_py(), n) for t in utf8(batch.column("text"))]
            if not sets:
                continue
            cells += np.bincount(np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS), minlength=1 << SKETCH_BITS)
            nodes = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64)
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(signed(nodes)), none.cast(pa.int32()), none.cast(pa.binary())], names
            )
        if cells.any():
            parts = cells.reshape(-1, SKETCH_PART)
            none = pa.nulls(len(parts), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names)

    return profile


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts"))
    return pa.table({"part": table.column("part")[:1].cast(pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


def _sketch(profiles: DataFrame) -> np.ndarray:
    """Counts of all documents' shingles, by cell; its size is fixed."""
    counts = profiles.where("part is not null").select("part", "counts")
    tables = counts.count() * SKETCH_PART >> SKETCH_BITS
    while tables:
        tables //= SKETCH_FAN_IN
        group = F.floor(F.rand(7) * (tables + 1)) if tables else F.lit(0)
        counts = counts.withColumn("heap", group).groupBy("part", "heap").applyInArrow(_add_up, "part int, counts binary")
    cells = np.zeros((1 << SKETCH_BITS) // SKETCH_PART * SKETCH_PART, np.int64).reshape(-1, SKETCH_PART)
    for row in counts.collect():
        cells[row.part] = np.frombuffer(row.counts, np.int64)
    return np.minimum(cells.reshape(-1), np.iinfo(np.int32).max).astype(np.int32)


def ordered(found: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Shingles with the rarest first, by a sketch that tells common ones from
    the rest; ties by hash.  The order is the same for all documents."""
    common = np.log2(sketch[found >> np.uint64(64 - SKETCH_BITS)] + 1.0) * 4
    return found[np.lexsort((found, common.astype(np.int32)))]


def _prefixes(n: int, percent: int, sketch):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, tokens = [], [], []
            for text in utf8(batch.column("text")):
                found = shingles(text.as_py(), n)
                if len(found):
                    nodes.append(xxhash.xxh3_64_intdigest(found.tobytes()))
                    sizes.append(len(found))
                    tokens.append(ordered(found, sketch.value)[: len(found) - least_shared(len(found), percent) + 1 + MOST_EXTRA])
            if tokens:
                ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(np.concatenate(tokens))))
                yield pa.RecordBatch.from_arrays([pa.array(signed(np.array(nodes, np.uint64))), pa.array(sizes, pa.int32()), lists], ["node", "size", "prefix"])

    return prefixes


def _postings(shared):
    """Shingles of the prefixes that may stand in several, with their places."""

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("prefix").value_lengths().to_numpy()
            tokens = batch.column("prefix").flatten().to_numpy()
            places = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            kept = np.flatnonzero(may_hold(shared.value, tokens))
            rows = np.repeat(np.arange(len(lengths)), lengths)[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(places[kept].astype(np.int32)), pa.array(tokens[kept]), *(batch.column(c).take(pa.array(rows)) for c in ("node", "size"))],
                ["position", "token", "node", "size"],
            )

    return postings


def _sets(n: int, wanted):
    """Whole sets of the documents whose ids may be ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column("doc_id").to_numpy())))
            found = [shingles(t.as_py(), n).tobytes() for t in utf8(batch.column("text"))]
            nodes = signed(np.array([xxhash.xxh3_64_intdigest(s) for s in found], np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(nodes), pa.array(found, pa.binary())], ["doc_id", "node", "set"])

    return sets


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for pair in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(s.as_py(), np.uint64) for s in pair)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                links.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    return verify


def _nodes(pairs: DataFrame) -> DataFrame:
    """The sets that stand in written ``pairs``, to pick their rows from a table."""
    return sent_if_small(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), 2 * pairs.count())


def _prefixes_meet(percent: int) -> Column:
    """Whether a pair's prefixes, both lengthened by the smaller of their extra
    places, share that many shingles more than one.  A prefix that is its whole
    set need not share more than the sets must."""
    extra = F.least("extra_a", "extra_b")
    least = {x: F.ceil(F.col(f"size_{x}") * percent / 100).cast("int") for x in "ab"}
    long = [F.slice(f"prefix_{x}", F.lit(1), F.col(f"size_{x}") - least[x] + 1 + extra) for x in "ab"]
    return F.size(F.array_intersect(*long)) >= F.least(extra + 1, F.greatest(least["a"], least["b"]))


def _classes(scratch: Scratch, name: str, links: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels (node, label) after joining the classes that ``links`` (a, b)
    connect; a class is named by its smallest label.  Works on labels only:
    each takes the smallest among its neighbours, then that one's, until no
    label changes."""
    left, right = (labels.select(F.col("node").alias(x), F.col("label").alias(f"label_{x}")) for x in "ab")
    pairs = links.join(left, "a").join(right, "b").where("label_a <> label_b").select("label_a", "label_b").distinct()
    edges = scratch.keep(f"{name}-edges", pairs.unionAll(pairs.select("label_b", "label_a")))
    names = edges.groupBy(F.col("label_a").alias("old")).agg(F.least(F.min("label_b"), F.col("old")).alias("new"))
    step = 0
    names = scratch.keep(f"{name}-{step}", names)
    while True:
        # The smallest name among a label's neighbours, and the name of that name.
        near = edges.join(names, F.col("label_b") == F.col("old")).groupBy("label_a").agg(F.min("new").alias("near"))
        nearer = names.join(near, F.col("old") == F.col("label_a")).select("old", "new", F.least("new", "near").alias("least"))
        jump = names.select(F.col("old").alias("least"), F.col("new").alias("next"))
        step += 1
        moved = scratch.keep(f"{name}-{step}", nearer.join(jump, "least", "left").select("old", F.least("least", "next").alias("new"), (F.least("least", "next") < F.col("new")).alias("moved")))
        names = moved.select("old", "new")
        if moved.where("moved").isEmpty():
            break
    return labels.join(names, F.col("label") == F.col("old"), "left").select("node", F.coalesce("new", "label").alias("label"))


def near_duplicate_classes(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents that are linked, directly or through others.

    Two documents link if their sets of ``n``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; A-Z are lower-cased, words are runs
    of characters other than ASCII white space, and a text with fewer words is
    one shingle.  Returns doc_id, n_shingles and component_id (the smallest
    doc_id of the class), one row per row of ``docs``.  Null texts and texts
    without words link with nothing, each a class of its own.  Repeated rows
    are copies of one another; other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "similar")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = scratch.keep("profiles", texts.mapInArrow(_profile(n), "doc_id bigint, n_shingles bigint, node bigint, part int, counts binary"))
    sizes = scratch.keep("sizes", profiles.where("part is null").select("doc_id", "n_shingles", "node"))
    counts = _sketch(profiles)
    scratch.drop("profiles")
    sketch = spark.sparkContext.broadcast(counts)

    # Shingles that stand in the prefixes of several different sets.
    prefixes = scratch.keep("prefixes", texts.mapInArrow(_prefixes(n, percent, sketch), "node bigint, size int, prefix array<bigint>"))
    basic = F.slice("prefix", F.lit(1), F.col("size") - F.ceil(F.col("size") * percent / 100).cast("int") + 1)
    basic = prefixes.select("node", "size", basic.alias("prefix"))
    several = key_filter(basic.select("prefix"), int(counts.sum(dtype=np.int64)) * (100 - percent) // 100, repeated=True)
    several = spark.sparkContext.broadcast(several)
    met = scratch.keep("met", basic.mapInArrow(_postings(several), "position int, token bigint, node bigint, size int").distinct())
    # Members of a bucket stand in levels by how early the shingle comes in their
    # set, and by hash within a level.  Of many edited copies of a text, the least
    # edited have the fewest shingles of their own before it, so they lead.
    level = F.floor(LEVELS * F.col("position") / F.col("size")).alias("level")
    levels = met.groupBy("token", level).agg(F.count(F.lit(1)).alias("peers"))
    in_bucket = Window.partitionBy("token")
    levels = levels.select(
        "token", "level", "peers", F.sum("peers").over(in_bucket).alias("members"),
        (F.sum("peers").over(in_bucket.orderBy("level")) - F.col("peers")).alias("ahead"),
    ).where("members > 1")
    place = (F.col("ahead") + F.col("peers") * (F.xxhash64("node").cast("double") / 2.0**64 + 0.5)).alias("place")
    met = scratch.keep("buckets", met.withColumn("level", level).join(levels, ["token", "level"]).select("token", "node", "size", "position", "members", place))
    scratch.drop("met")
    largest = met.agg(F.max("members")).first()[0] or 0

    crowd = met.groupBy("node").agg(F.sum(F.col("members") - 1).alias("expected"))
    extra = F.least(F.lit(MOST_EXTRA), F.greatest(F.lit(0), F.ceil(4 * F.log2(F.col("expected") / CROWDED)))).cast("int")
    first = sizes.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(crowd, "node").select("node", "doc_id", extra.alias("extra"))
    first = scratch.keep("candidates", first)
    long = scratch.keep("long", prefixes.join(first, "node").dropDuplicates(["node"]).select("node", "size", "extra", "prefix"))
    scratch.drop("prefixes")
    crowded = first.count()

    labels, latest = first.select("node", F.col("doc_id").alias("label")), "candidates"
    for number in count():
        low, high = LEADERS * GROWTH ** (number - 1) if number else 0, LEADERS * GROWTH**number
        if low >= largest:
            break
        known = met.where(F.col("members") > low).join(sent_if_small(labels, crowded), "node")
        members = {
            x: known.select("token", F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("size", "position", "place", "label"))) for x in "ab"
        }
        leaders = members["a"].where((F.col("place_a") >= low) & (F.col("place_a") < high))
        later = (F.col("place_b") > F.col("place_a")) | ((F.col("place_b") == F.col("place_a")) & (F.col("b") > F.col("a")))
        # The first shingle that two sets share has all others they share behind
        # it in both; where too few are left, the sets cannot be similar.
        left = F.least(F.col("size_a") - F.col("position_a"), F.col("size_b") - F.col("position_b"))
        alike = left * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))
        found = leaders.join(members["b"], "token").where(later & alike & (F.col("label_a") != F.col("label_b"))).select("a", "b").distinct()
        found = scratch.keep(f"found{number}", found)
        near = long.join(_nodes(found), "node", "left_semi")
        ends = [near.select(*(F.col(c).alias(x if c == "node" else f"{c}_{x}") for c in long.columns)) for x in "ab"]
        pairs = scratch.keep(f"pairs{number}", found.join(ends[0], "a").join(ends[1], "b").where(_prefixes_meet(percent)).select("a", "b"))
        scratch.drop(f"found{number}")
        if pairs.isEmpty():
            continue
        # Whole sets, of the documents in these pairs only.
        own_text = scratch.keep(f"chosen{number}", first.join(_nodes(pairs), "node", "left_semi").select("node", "doc_id"))
        chosen = own_text.count()
        wanted = spark.sparkContext.broadcast(key_filter(own_text.select("doc_id"), chosen))
        sets = texts.mapInArrow(_sets(n, wanted), "doc_id bigint, node bigint, set binary").join(sent_if_small(own_text, chosen), ["node", "doc_id"], "left_semi")
        sets = scratch.keep(f"sets{number}", sets.select("node", "set"))
        whole = [sets.select(F.col("node").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab"]
        # Each set meets one leader first; most of its other pairs are then within a class.
        once = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
        for turn, due in enumerate((once, pairs.join(once, ["a", "b"], "left_anti"))):
            for x in "ab":
                due = due.join(sent_if_small(labels.select(F.col("node").alias(x), F.col("label").alias(f"label_{x}")), crowded), x)
            due = scratch.keep(f"due{number}-{turn}", due.where("label_a <> label_b").select("a", "b"))
            links = sent_if_small(due, due.count()).join(whole[0], "a").join(whole[1], "b").mapInArrow(_verify(percent), "a bigint, b bigint")
            links = scratch.keep(f"links{number}-{turn}", links)
            if not links.isEmpty():
                latest = f"labels{number}-{turn}"
                labels = scratch.keep(latest, _classes(scratch, f"classes{number}-{turn}", links, labels))
        scratch.drop(f"sets{number}", f"pairs{number}", f"chosen{number}")
    scratch.drop_others("sizes", latest)
    # Sets without candidates are named by their own smallest document.
    own = sizes.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("own")).where("own is not null")
    named = own.join(labels, "node", "left").select("node", F.coalesce("label", "own").alias("component_id"))
    return sizes.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least nine tenths of their three-word shingles."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"), n=3, percent=90)
