"""Align the tokens that two tokenizers make of the same texts.

Both token sequences tile the same bytes.  In a batch of documents an as-of
merge, keyed by document, finds for each token's start the token of the other
side that covers it; both directions together give every overlap.  Where tokens
of both sides end together, they close a group that says the same in both
vocabularies.

How often two ids are linked is counted over the whole corpus.  Documents are
handled in blocks: a block lists its distinct links once, the corpus-wide counts
are joined to these lists, and each list then meets its own block's documents.
So even a link that almost every document holds is one row per block.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchdown.llm.scratch import Scratch

#: How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose tokens are merged at once, and those of a block.
PIECE_BYTES, BLOCK_BYTES = 1 << 20, 1 << 24

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
BLOCK_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, block bigint, links binary, pairs array<bigint>, documents array<bigint>"
SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"


@dataclass(frozen=True)
class Tokenizer:
    """Encodes texts, and knows the bytes of every id."""

    encode: object
    pieces: list[bytes]

    @functools.cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(p) for p in self.pieces], np.int64)

    @functools.cached_property
    def labels(self) -> dict[str, np.ndarray]:
        """Every id in decimal, by the mark that follows it."""
        return {end: np.array([f"{i}{end}" for i in range(len(self.pieces))], object) for end in ",|;"}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def byte_level(file: bytes) -> Tokenizer:
    """A byte-level BPE from its JSON description, special tokens left out.

    Its merges must be numbered in the order in which they apply."""
    model = json.loads(file)["model"]
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = [model["vocab"][a + b] for a, b in merges]
    if order != sorted(order):
        raise ValueError("merges are not numbered in their order")
    special = {t["content"] for t in json.loads(file).get("added_tokens", [])}
    ranks = {token: i for token, i in ranks.items() if token.decode("utf-8", "replace") not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(model["vocab"].values()) + 1)
    for token, i in ranks.items():
        pieces[i] = token
    return Tokenizer(lambda texts: [encoding.encode_ordinary(f" {t}") for t in texts], pieces)


@functools.lru_cache(maxsize=2)
def sentence_pieces(file: bytes) -> Tokenizer:
    """A sentencepiece model, which puts a space before the text itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(n[1:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces)


def covering(starts: np.ndarray, docs: np.ndarray, other: np.ndarray, other_docs: np.ndarray) -> np.ndarray:
    """For each start, the place of the other side's token that covers it: the
    last one in the same document that starts no later."""
    right = pd.DataFrame({"start": other, "doc": other_docs, "place": np.arange(len(other))})
    return pd.merge_asof(pd.DataFrame({"start": starts, "doc": docs}), right, on="start", by="doc")["place"].to_numpy(np.int64)


def _sides(tokens: list[list[int]], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, documents, byte ends (counted through the whole batch) and number of
    tokens per document."""
    sizes = np.array([len(t) for t in tokens], np.int64)
    ids = np.fromiter((i for t in tokens for i in t), np.int64, sizes.sum())
    return ids, np.repeat(np.arange(len(tokens)), sizes), np.cumsum(tokenizer.lengths[ids]), sizes


def align(a: list[list[int]], b: list[list[int]], first: Tokenizer, second: Tokenizer) -> dict[str, np.ndarray | list]:
    """Groups and links of documents whose two token lists spell the same bytes.

    Gives per document n_groups, n_links and groups_sha256, and per distinct
    link of a document its document, pair (a number made of both ids) and times."""
    (ids_a, docs_a, ends_a, sizes_a), (ids_b, docs_b, ends_b, sizes_b) = _sides(a, first), _sides(b, second)
    starts_a, starts_b = ends_a - first.lengths[ids_a], ends_b - second.lengths[ids_b]
    over_a = covering(starts_a, docs_a, starts_b, docs_b)
    over_b = covering(starts_b, docs_b, starts_a, docs_a)
    # A pair that starts together was found from both sides.
    extra = starts_a[over_b] != starts_b
    link_docs = np.concatenate([docs_a, docs_b[extra]])
    pairs = np.concatenate([ids_a, ids_a[over_b[extra]]]) * len(second.pieces) + np.concatenate([ids_b[over_a], ids_b[extra]])
    width = len(first.pieces) * len(second.pieces)
    distinct, times = np.unique(link_docs * width + pairs, return_counts=True)

    # Tokens in reading order, group by group, the first side's before the second's.
    closes_a, closes_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
    upto_a, upto_b = np.r_[0, np.flatnonzero(closes_a) + 1], np.r_[0, np.flatnonzero(closes_b) + 1]
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    text = np.empty(len(ids_a) + len(ids_b), object)
    text[np.arange(len(ids_a)) + upto_b[group_a]] = np.where(closes_a, first.labels["|"][ids_a], first.labels[","][ids_a])
    text[np.arange(len(ids_b)) + upto_a[group_b + 1]] = np.where(closes_b, second.labels[";"][ids_b], second.labels[","][ids_b])
    bounds = np.r_[0, np.cumsum(sizes_a + sizes_b)]
    joined = ("".join(text[lo:hi].tolist())[:-1] for lo, hi in zip(bounds[:-1], bounds[1:]))
    return {
        "n_groups": np.bincount(docs_a[closes_a], minlength=len(a)),
        "n_links": np.bincount(link_docs, minlength=len(a)),
        "groups_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in joined],
        "docs": distinct // width, "pairs": distinct % width, "times": times,
    }


def _pack(pairs: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending pairs as steps, and their times, compressed."""
    return zstandard.compress(np.concatenate([np.diff(pairs, prepend=0), times]).tobytes(), 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(zstandard.decompress(packed), np.int64).reshape(2, -1)
    return np.cumsum(values[0]), values[1]


def _pieces(batch: pa.RecordBatch, size: int) -> Iterator[tuple[list, list[str]]]:
    """Runs of documents with about ``size`` bytes of text."""
    ids, texts, held = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
        ids.append(doc_id)
        texts.append(text or "")
        held += len(texts[-1])
        if held >= size:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def _spell(tokens: list[int], tokenizer: Tokenizer) -> bytes:
    return b"".join(map(tokenizer.pieces.__getitem__, tokens))


def _blocks(files):
    """Per document its figures and packed links; per block its distinct links
    and how many of its documents hold each."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level(files.value[0]), sentence_pieces(files.value[1])
        block, held, found = TaskContext.get().partitionId() << 32, 0, []

        def listed() -> pa.RecordBatch:
            pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
            documents = np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)
            row = {"block": block, "pairs": pairs.tolist(), "documents": documents.tolist()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for ids, texts in _pieces(batch, PIECE_BYTES):
                rows = [{"doc_id": i, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "block": block} for i in ids]
                a, b = first.encode(texts), second.encode(texts)
                wanted = [f" {t}".encode() for t in texts]
                same = [n for n, t in enumerate(texts) if t and _spell(a[n], first) == wanted[n] == _spell(b[n], second)]
                if same:
                    result = align([a[n] for n in same], [b[n] for n in same], first, second)
                    ends = np.searchsorted(result["docs"], np.arange(len(same) + 1))
                    for k, n in enumerate(same):
                        links = slice(ends[k], ends[k + 1])
                        rows[n] |= {
                            "n_a": len(a[n]), "n_b": len(b[n]), "n_groups": int(result["n_groups"][k]), "n_links": int(result["n_links"][k]),
                            "groups_sha256": result["groups_sha256"][k], "links": _pack(result["pairs"][links], result["times"][links]),
                        }
                    found.append(np.unique(result["pairs"], return_counts=True))
                yield pa.RecordBatch.from_pylist(rows, schema)
                held += sum(map(len, wanted))
                if held >= BLOCK_BYTES and found:
                    yield listed()
                    block, held, found = block + 1, 0, []
        if found:
            yield listed()

    fields = [(c, pa.int64()) for c in COLUMNS[:-1]] + [("groups_sha256", pa.string()), ("block", pa.int64()), ("links", pa.binary())]
    schema = pa.schema([*fields, ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64()))])
    return blocks


def _look_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up the corpus-wide counts of the links of one block's documents."""
    pairs = counts.column("pair").to_numpy()
    order = np.argsort(pairs)
    pairs, count, best = (x[order] for x in (pairs, counts.column("count").to_numpy(), counts.column("best").to_numpy()))
    n_best, count_sum = [], []
    for packed in documents.column("links"):
        links, times = _unpack(packed.as_py())
        place = np.searchsorted(pairs, links)
        n_best.append(int(times[best[place]].sum()))
        count_sum.append(int((times * count[place]).sum()))
    return documents.select(COLUMNS).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """How a byte-level BPE (A) and a sentencepiece model (B) cut each text.

    Both read the text with a space before it; strings of special tokens are
    plain text.  Returns per row of ``docs``: doc_id, n_a and n_b (tokens),
    n_groups, n_links (overlapping pairs of tokens), groups_sha256 (of
    ``a1,a2|b1;a3|b2``), n_best (links whose pair of ids is the most common one of
    its A id, by documents that hold it) and count_sum (these documents, summed
    over the links).

    Null and empty texts, and texts that a tokenizer does not spell back to the
    same bytes, have no tokens: zeros and an empty string.  Repeated rows count
    as documents of their own; an empty table gives no rows; other columns are
    ignored.  The files are read where this is called and sent to the tasks.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "alignment")
    files = spark.sparkContext.broadcast(tuple(open(f, "rb").read() for f in (byte_level_file, pieces_file)))
    width = len(sentence_pieces(files.value[1]).pieces)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = scratch.keep("blocks", texts.mapInArrow(_blocks(files), BLOCK_SCHEMA))

    listed = blocks.where("pairs is not null").select("block", F.inline(F.arrays_zip("pairs", "documents")).alias("pair", "documents"))
    totals = listed.groupBy("pair").agg(F.sum("documents").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    totals = totals.select("pair", "count", (F.col("count") == most).alias("best"))
    counts = listed.select(F.col("block").alias("of_block"), "pair").join(totals, "pair")
    documents = blocks.where("pairs is null").select(*COLUMNS, "block", "links")
    linked = documents.where("links is not null").groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(_look_up, SCHEMA)
    none = F.lit(0).cast("bigint")
    return linked.unionAll(documents.where("links is null").select(*COLUMNS, none.alias("n_best"), none.alias("count_sum")))


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two public tokenizers, in the folder ``tokenizers`` or TOKENIZER_DIR, cut the documents."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return align_tokens(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
