"""Toxicity of texts whose offensive words may be disguised.

Words written with digits and signs for letters, with spaces or dots between
letters, or with letters repeated are read as a noisy channel's output: a
lattice holds the letters each character may stand for, and Viterbi decoding
under a character language model of the corpus restores the likeliest word.
The restored text is then scored by the words and word beginnings that labelled
documents show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm.scratch import Scratch
from touchdown.llm.words import ngram_hashes, utf8, word_hashes

#: Letters that a digit or sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
#: Letters of the language model, after the word break.
_LETTERS = 27
#: Labelled documents that the scores are learned from, at most; by hash of the id.
MAX_LABELLED = 30_000
#: Share of its documents that must be toxic for a term to count; weaker hints
#: would add up in long texts.  Beginnings are shared by more words and need more.
TELLING, TELLING_BEGINNING = 0.6, 0.95
#: Word beginnings that count as features, by length.
BEGINNINGS = (4, 5, 6)
TOXIC_FROM = 0.3

_EDGES = ".,;:!?\"'()[]{}*#%&$|-_/<>=~`«»¡¿…"
_SIGNS = "0134578@$!|+9"
_DISGUISED = re.compile(rf"(?=[a-z{re.escape(_SIGNS)}]*+$).*?(?:[a-z][{re.escape(_SIGNS)}]|[{re.escape(_SIGNS)}][a-z])")
_APART = re.compile(rf"(?<![^\s])(?:[a-z{re.escape(_SIGNS)}][ ._*-]){{3,}}[a-z{re.escape(_SIGNS)}](?![^\s.,;:!?])")
_REPEATED = re.compile(r"([a-z])\1\1")
_RUN = re.compile(r"(.)\1{3,}")
_CODES = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 0 for b in range(256)], np.int64)


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of four successive letters, word breaks included, in all texts."""
    counts = np.zeros(_LETTERS**4, np.int64)
    for batch in batches:
        for text in utf8(batch.column(0)):
            codes = _CODES[np.frombuffer(text.as_py(), np.uint8)]
            codes = np.r_[0, codes, 0]
            codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
            if len(codes) > 3:
                np.add.at(counts, ((codes[:-3] * _LETTERS + codes[1:-2]) * _LETTERS + codes[2:-1]) * _LETTERS + codes[3:], 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["letters", "n"])


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log-probability of a letter after three others.  Its size is fixed by the
    alphabet; its counts cover every text."""
    rows = texts.mapInArrow(_count_letters, "letters int, n bigint").groupBy("letters").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(_LETTERS**4, 0.01)
    counts[rows.column("letters").to_numpy()] += rows.column("n").to_numpy()
    counts = counts.reshape(-1, _LETTERS)
    return np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32).reshape(-1)


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest letters behind a disguised word: Viterbi decoding over the
    letters each character may stand for; three or more equal letters in a row
    may be one or two."""
    columns: list[list[str]] = []
    for run in re.finditer(r"(.)\1*", re.sub(r"[ ._*-]", "", word)):
        letters = STANDS_FOR.get(run[1], run[1])
        if len(run[0]) > 2:
            columns.append([x * n for x in letters for n in (1, 2)])
        else:
            columns += [list(letters)] * len(run[0])
    # By the last three letters: the score, and the letters as links to those before.
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for options in [*columns, ["`"]]:  # the character before "a" stands for the word break
        following: dict[int, tuple[float, tuple | None]] = {}
        for state, (score, before) in paths.items():
            for option in options:
                at, total = state, score
                for letter in option:
                    code = ord(letter) - 96
                    total += float(model[at * _LETTERS + code])
                    at = (at * _LETTERS + code) % _LETTERS**3
                if at not in following or total > following[at][0]:
                    following[at] = (total, (before, option))
        paths = following
    last, letters = max(paths.values(), key=lambda path: path[0])[1][0], []
    while last:
        last, option = last
        letters.append(option)
    return "".join(reversed(letters))


def restored_words(text: str, decode) -> set[str]:
    """Distinct words of a text, lower-cased, with disguised ones restored."""
    text = text.lower()
    words = set()
    for word in set(text.split()):
        bare = word.strip(_EDGES)
        if bare.isalpha():
            words.add(decode(bare) if bare.isascii() and _REPEATED.search(bare) else bare)
        else:
            signs = word.strip(".,;:?\"'()*#%&")
            # However long a run of equal characters, it reads as one of three.
            words.add(decode(_RUN.sub(r"\1\1\1", signs)) if _DISGUISED.match(signs) else bare)
    words.update(decode(m[0]) for m in _APART.finditer(text))
    return words


def terms(words: set[str]) -> set[str]:
    """Words and their beginnings, the latter marked by a hyphen."""
    return words | {f"{w[:n]}-" for w in words for n in BEGINNINGS if len(w) > n}


def _mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of each text's three-word runs, which near copies
    nearly always share."""
    for batch in batches:
        hashes = [word_hashes(t.as_py().lower().split()) for t in utf8(batch.column("text"))]
        kinds = [int(ngram_hashes(h, min(3, len(h))).min()) >> 1 if len(h) else None for h in hashes]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kinds, pa.int64())], ["doc_id", "text", "toxic", "kind"])


def _decoder(model):
    return lru_cache(100_000)(lambda word: restore(word, model.value))


def _count_terms(model, among):
    """Documents that hold each term, of all terms or those given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, decode = Counter(), _decoder(model)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                own = terms(restored_words(text or "", decode))
                found.update(own if among is None else own & among)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    return count


def toxic_terms(labelled: DataFrame, model) -> tuple[dict[str, float], float]:
    """Probability of being toxic for documents with each telling term, and for
    any document.  ``labelled`` has text and toxic and is bounded.

    A term counts if its documents are as many times likelier under its own share
    of toxic ones than under the general share as there are labelled documents:
    the more texts, the more terms that look toxic by chance."""
    total = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    share = (toxic + 0.5) / (toxic + clean + 1)
    sure = math.log(max(toxic + clean, 1))
    least = sure / math.log(1 / share)

    def count(label: int, among: set[str] | None) -> DataFrame:
        return labelled.where(F.col("toxic") == label).select("text").mapInArrow(_count_terms(model, among), "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))

    often = {r.term: r.n for r in count(1, None).where(F.col("n") >= least).collect()}
    elsewhere = {r.term: r.n for r in count(0, set(often)).collect()} if often else {}
    known = {}
    for term, n in often.items():
        other = elsewhere.get(term, 0)
        p = n / (n + other)
        ratio = n * math.log(p / share) + (other * math.log((1 - p) / (1 - share)) if other else 0)
        if p >= max(share, TELLING_BEGINNING if term.endswith("-") else TELLING) and ratio >= sure:
            known[term] = (n + share) / (n + other + 1)
    return known, share


def _score(model, known: dict[str, float], share: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _decoder(model)
        for batch in batches:
            scores, reasons = [], []
            for text in batch.column("text").to_pylist():
                found = sorted(t for t in terms(restored_words(text or "", decode)) if t in known)
                clean = (1 - share) if not found else math.prod(1 - known[t] for t in found)
                # Without any telling term a document is less likely toxic than average.
                scores.append(1 - clean if found else share / 4)
                reasons.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(reasons, pa.list_(pa.string()))], ["doc_id", "score", "terms"])

    return score


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) from 0 to 1.

    ``labels`` has doc_id and toxic (0 or 1), from which at most
    ``MAX_LABELLED`` documents are learned from; null labels are ignored, and of
    several the highest counts.  Returns doc_id, score and terms (what told),
    one row per row of ``docs``.  Null and empty texts score as texts without
    telling terms, as everything does when there are no labels.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model = spark.sparkContext.broadcast(letter_model(texts.select("text")))
    chosen = (
        labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    )
    marked = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").mapInArrow(_mark_copies, "doc_id bigint, text string, toxic int, kind bigint")
    # Copies say nothing new about a word, so one of each kind and label is enough.
    single = marked.groupBy("kind", "toxic").agg(F.min(F.struct("doc_id", "text")).alias("one")).select("one.text", "toxic")
    labelled = Scratch(spark, "toxicity").keep("labelled", single)
    known, share = toxic_terms(labelled, model)
    return texts.mapInArrow(_score(model, known, share), "doc_id bigint, score double, terms array<string>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels;
    held_out marks the documents whose labels were not used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "terms")
