"""Find benchmark items inside documents, allowing a budget of edits.

An item that occurs with at most k edits, cut into k + 1 pieces, keeps at least
one piece unchanged (pigeonhole).  One automaton finds every exact piece in
every document; each hit is then verified with Myers' bit-parallel edit
distance over the stretch of text where the item would have to lie.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm.scratch import Scratch

#: One edit is allowed for so many characters of an item.
CHARACTERS_PER_EDIT = 15
#: Items are matched in blocks of at most about so many characters, the size of
#: one automaton; every block is searched in all documents.
BLOCK_CHARACTERS = 2_000_000

_BREAKS = string.punctuation.encode() + b" \t\n\r\x0b\x0c"
_SPACED = bytes.maketrans(_BREAKS, b" " * len(_BREAKS))


def normalise(text: str | None) -> str:
    """Lower-case, with each run of ASCII punctuation and white space as one
    space, and none at the ends."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_SPACED).split()).decode()


def pieces(item: str) -> list[tuple[int, str]]:
    """The item in edit budget + 1 pieces of nearly equal length, each with its
    offset."""
    n = len(item) // CHARACTERS_PER_EDIT + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any substring of ``text``, and the end
    of the first such substring (Myers' algorithm, one machine word per item)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best, end = score, 0
    for j, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus) & full
        down = plus & horizontal
        score += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if score < best:
            best, end = score, j
    return best, end


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether a stretch of a normalised text neither starts nor ends inside a word."""
    return text[start - 1 : start] in ("", " ") and text[end : end + 1] in ("", " ")


def occurrences(text: str, automaton: ahocorasick.Automaton, items: list[tuple[int, str]]) -> Iterator[tuple[int, int, int, int]]:
    """(item number, start, end, edits) of the best occurrence of each item in a
    normalised text."""
    starts: dict[int, set[int]] = {}
    for end, found in automaton.iter(text):
        for number, offset, length in found:
            starts.setdefault(number, set()).add(end + 1 - length - offset)
    for number, places in starts.items():
        item = items[number][1]
        budget = len(item) // CHARACTERS_PER_EDIT
        best = (budget + 1, 0, 0)
        verified = -1
        for place in sorted(places):
            if text.startswith(item, place) and place >= 0:
                if not budget and not _whole_words(text, place, place + len(item)):
                    continue
                best = (0, place, place + len(item))
                break
            if place <= verified:
                continue
            # One window serves every hit whose start differs by at most the budget.
            low, verified = max(0, place - budget), place + budget
            window = text[low : verified + len(item) + budget]
            edits, end = best_match(item, window)
            if edits < best[0]:
                reach = window[:end][::-1]
                best = (edits, low + end - best_match(item[::-1], reach)[1], low + end)
        if best[0] <= budget:
            yield number, best[1], best[2], best[0]


def _search(items: list[tuple[int, str]]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: dict[str, list[tuple[int, int, int]]] = {}
        for number, (_, item) in enumerate(items):
            for offset, piece in pieces(item):
                keys.setdefault(piece, []).append((number, offset, len(piece)))
        automaton = ahocorasick.Automaton()
        for piece, places in keys.items():
            automaton.add_word(piece, places)
        automaton.make_automaton()
        for batch in batches:
            rows = [
                (doc_id, items[number][0], start, end, edits)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for number, start, end, edits in occurrences(normalise(text), automaton, items)
            ]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["doc_id", "item_id", "start", "end", "edits"]
            )

    return search


def _blocks(scratch: Scratch, benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Normalised items, block by block; only one block is on the driver."""
    sized = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).where("length(text) > 0")
    characters = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    count = characters // BLOCK_CHARACTERS + 1
    numbered = sized.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(count))).distinct()
    if count > 1:
        numbered = scratch.keep("items", numbered)
    for block in range(count):
        rows = numbered.where(F.col("block") == block).orderBy("item_id", "text").collect()
        items = [(r.item_id, item) for r in rows if (item := normalise(r.text))]
        if items:
            yield items


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in every document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Texts are
    compared lower-cased, punctuation and white space taken as one space.  An
    item is found if some stretch of the document differs from it by at most
    one edit for every ``CHARACTERS_PER_EDIT`` characters; shorter items must
    occur unchanged, as whole words.  Returns doc_id, item_id, start and end (characters of the
    normalised text) and edits, for the best occurrence.  Null or empty texts
    and items match nothing; repeated rows give repeated matches; other columns
    are ignored.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, start int, end int, edits int"
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [texts.mapInArrow(_search(items), schema) for items in _blocks(Scratch(spark, "benchmark"), benchmark)]
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold a benchmark item, and where."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
