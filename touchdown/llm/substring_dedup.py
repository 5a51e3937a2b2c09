"""Repeated passages by relative Lempel-Ziv parsing.

The letters of the parse are windows: one for every place of a text, standing
for the next ``WINDOW`` words.  At each place the parse looks the letter up in a
reference.  If the reference holds it, a factor starts there and runs on for as
long as text and reference agree; otherwise the letter is new and the parse moves
on by one.  A factor of one letter is already ``WINDOW`` words long, so none is
too short to count, and the windows that reach across the end of a factor are
letters of their own, which the parse looks up next.

The reference is all earlier text, indexed in blocks.  Every document is first
parsed against the block of documents it is read with.  Letters that are new
there go to blocks that hold the text around one shorter run of words, the
window's minimizer (the smallest hash of such a run inside it).  Equal windows of
any two documents thus meet in one block, so each letter is looked up in every
block that can hold it, and neighbouring letters mostly travel together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm.scratch import Scratch
from touchdown.llm.words import ngram_hashes, utf8, word_hashes

#: Words of a window; no shorter repetition counts.
WINDOW = 20
#: Words of the runs among which the minimizer is chosen.
SEED = 8
#: Words after which a block of documents is closed.
BLOCK_WORDS = 1_500_000
#: Characters whose letters meet in one block of the whole reference, on average.
GROUP_CHARACTERS = 8_000_000

#: Arrays that travel in one row: stretches of letters, or factors and their sources.
_ARRAYS = {"docs": np.int64, "starts": np.int32, "lengths": np.int32, "letters": np.uint64, "source_docs": np.int64, "source_starts": np.int32}
_FACTOR = ["docs", "starts", "lengths", "source_docs", "source_starts"]
_FACTORS = {"doc_id": np.int64, "start": np.int32, "stop": np.int32, "source_id": np.int64, "source_start": np.int32}


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Smallest hash of each run of ``width`` neighbours."""
    size, least = 1, hashes
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _stretches(docs: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each stretch of consecutive letters of one
    document that share a minimizer."""
    breaks = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1) | (seeds[1:] != seeds[:-1])
    first = np.flatnonzero(np.r_[True, breaks]) if len(docs) else np.empty(0, int)
    return first, np.diff(np.r_[first, len(docs)])


def _agreement(letters: np.ndarray, follows: np.ndarray, a: int, b: int) -> int:
    """For how many letters the texts from ``a`` and from the earlier ``b`` on
    continue alike."""
    length, step = 0, 8
    while True:
        x, y = slice(a + length, a + length + step), slice(b + length, b + length + step)
        size = len(letters[x])
        alike = (letters[x] == letters[y][:size]) & follows[x] & follows[y][:size]
        if size < step or not alike.all():
            return length + (size if alike.all() else int(alike.argmin()))
        length, step = length + step, 2 * step


def parse(letters: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Factors of a text against all that stands before them in it: first index,
    length in letters and index of the source.  The fourth array tells which
    letters are new.  ``docs`` and ``starts`` say where each letter stands, in
    rising order; equal letters at one place are the same letter read twice."""
    count = len(letters)
    _, first, letters = np.unique(letters, return_index=True, return_inverse=True)
    source = first[letters]
    old = (docs[source] != docs) | (starts[source] != starts)
    follows = np.r_[False, (docs[1:] == docs[:-1]) & (starts[1:] == starts[:-1] + 1)][:count]
    # Pieces of factors: letters whose first occurrences follow one another.
    at = np.flatnonzero(old)
    near = np.r_[False, (at[1:] == at[:-1] + 1) & (source[at[1:]] == source[at[:-1]] + 1)][: len(at)]
    begins = np.flatnonzero(~(near & follows[at] & follows[source[at]]))
    begin, length = at[begins], np.diff(np.r_[begins, len(at)])
    end, beyond = begin + length, source[begin] + length
    inside = np.minimum(end, count - 1)
    goes_on = (end < count) & (letters[inside] == letters[beyond]) & follows[inside] & follows[beyond] & old[inside]
    factors, done = [], 0
    for a, b, more in zip(begin.tolist(), end.tolist(), goes_on.tolist()):
        a = max(a, done)
        if a < b:
            size = b - a
            if more:
                size += _agreement(letters, follows, b, int(source[a]) + size)
            factors.append((a, size))
            done = a + size
    begin, length = np.array(factors, int).reshape(-1, 2).T
    return begin, length, source[begin], ~old


def _packed(part: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row of arrays; those not given stay null."""
    packed = [pa.array([columns[c].astype(t).tobytes() if c in columns else None], pa.binary()) for c, t in _ARRAYS.items()]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), *packed], ["part", *_ARRAYS])


def _parse_block(block: list[tuple[int, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Factors of a block's documents against the block, and their new letters,
    cut up for the blocks of the whole reference."""
    block = sorted((b for b in block if len(b[1]) >= WINDOW), key=lambda b: b[0])
    if not block:
        return
    letters = np.concatenate([ngram_hashes(h, WINDOW) for _, h in block])
    seeds = np.concatenate([_minimizers(ngram_hashes(h, SEED), WINDOW - SEED + 1) for _, h in block])
    counts = [len(h) - WINDOW + 1 for _, h in block]
    docs = np.repeat(np.array([d for d, _ in block], np.int64), counts)
    starts = np.concatenate([np.arange(n, dtype=np.int32) for n in counts])
    begin, length, source, new = parse(letters, docs, starts)
    if len(begin):
        yield _packed(
            int(docs[0]) % parts, docs=docs[begin], starts=starts[begin], lengths=length, source_docs=docs[source], source_starts=starts[source]
        )

    docs, starts, seeds, letters = docs[new], starts[new], seeds[new], letters[new]
    first, length = _stretches(docs, starts, seeds)
    part = (seeds[first] >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    part, first, length = part[order], first[order], length[order]
    ends = np.cumsum(length)
    # The letters of each stretch, in the new order.
    place = np.arange(ends[-1]) - np.repeat(ends - length, length) + np.repeat(first, length)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
    offsets = np.r_[0, ends]
    for a, b in zip(cuts[:-1], cuts[1:]):
        at = first[a:b]
        yield _packed(int(part[a]), docs=docs[at], starts=starts[at], lengths=length[a:b], letters=letters[place[offsets[a] : offsets[b]]])


def _index(parts: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                hashes = word_hashes(text.as_py().split())
                block.append((doc_id, hashes))
                size += len(hashes)
                if size >= BLOCK_WORDS:
                    yield from _parse_block(block, parts)
                    block, size = [], 0
        yield from _parse_block(block, parts)

    return index


def _parse_part(table: pa.Table) -> pa.Table:
    """Factors of the letters that meet in one block of the whole reference,
    along with those that were found before."""
    rows = [{c: np.frombuffer(r[c], t) for c, t in _ARRAYS.items() if r[c] is not None} for r in table.select(list(_ARRAYS)).to_pylist()]
    found = [[r[c] for c in _FACTOR] for r in rows if "letters" not in r]
    indexed = [r for r in rows if "letters" in r]
    if indexed:
        docs, starts, lengths, letters = (np.concatenate([r[c] for r in indexed]) for c in ("docs", "starts", "lengths", "letters"))
        offsets = np.cumsum(lengths) - lengths
        order = np.lexsort((starts, docs))
        docs, starts, lengths, offsets = docs[order], starts[order], lengths[order], offsets[order]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        letters = letters[inside + np.repeat(offsets, lengths)]
        docs, starts = np.repeat(docs, lengths), np.repeat(starts, lengths) + inside
        begin, length, source, _ = parse(letters, docs, starts)
        found.append([docs[begin], starts[begin], length, docs[source], starts[source]])
    docs, starts, lengths, source_docs, source_starts = (np.concatenate(c) for c in zip(*found))
    columns = docs, starts, starts + lengths + WINDOW - 1, source_docs, source_starts
    return pa.table({name: c.astype(t) for (name, t), c in zip(_FACTORS.items(), columns)})


def repeated_passages(docs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Factors that together cover every window of ``WINDOW`` words that also
    starts earlier, in a smaller doc_id or at an earlier place of the same
    document.

    Returns doc_id, start and stop (word places, stop exclusive), source_id and
    source_start: the same words stand there, and earlier.  Factors of one
    document may overlap.  Texts without an id have no factors and are no
    source.  Rows that share a doc_id count as one document, so a repeated row
    does not repeat itself."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    index = texts.mapInArrow(_index(characters // GROUP_CHARACTERS + 1), "part bigint, " + ", ".join(f"{c} binary" for c in _ARRAYS))
    factors = index.groupBy("part").applyInArrow(_parse_part, "doc_id bigint, start int, stop int, source_id bigint, source_start int")
    return (scratch or Scratch(docs.sparkSession, "passages")).keep("factors", factors)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, factors in zip(utf8(batch.column("text")), batch.column("factors").to_pylist()):
            words = text.as_py().split()
            totals.append(len(words))
            if factors:
                edges = np.zeros(len(words) + 1, np.int32)
                np.add.at(edges, [f["start"] for f in factors], 1)
                np.add.at(edges, [f["stop"] for f in factors], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the passages that occurred earlier.

    Returns doc_id, n_words, n_removed and kept_text (the remaining words joined
    by one space), one row per row of ``docs``.  Words are runs of characters
    other than ASCII white space, compared unchanged.  Null and empty texts have
    no words; a text shorter than a window keeps all; of equal texts the
    smallest doc_id stays whole.  Other columns are ignored.
    """
    factors = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("factors"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(factors, "doc_id", "left").mapInArrow(_cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
