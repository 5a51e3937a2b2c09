"""Repeated bytes are removed as a search for every string would remove them."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from touchdown.llm import byte_dedup, suffix_arrays
from touchdown.llm.suffix_arrays import common_prefixes, suffix_array


@pytest.mark.parametrize("few_letters", [0, 512, 10**9])
def test_suffix_arrays_and_common_prefixes(monkeypatch, few_letters):
    monkeypatch.setattr(suffix_arrays, "FEW_LETTERS", few_letters)
    draw = random.Random(few_letters)
    for number in range(300):
        letters = draw.choice([1, 2, 3, 250])
        text = bytes(draw.randrange(letters) for _ in range(draw.randrange(1, 60)))
        text = (text[:5] * 20)[: len(text)] if number % 3 == 0 else text
        array = suffix_array(np.frombuffer(text, np.uint8))
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert array.tolist() == want
        shared = common_prefixes(np.frombuffer(text, np.uint8), array)
        for before, i in zip(want, want[1:]):
            n = shared[i]
            assert text[i : i + n] == text[before : before + n] and text[i + n : i + n + 1] != text[before + n : before + n + 1]


def _plain(rows, window):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    result = []
    for (doc, _), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        result.append((doc, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


def _texts(draw):
    make = lambda n: "".join(draw.choice("abcdefgh éß") for _ in range(n))
    passage, text = make(120), make(300)
    rows = [make(draw.randrange(5, 200)) + passage[draw.randrange(20) :] + make(draw.randrange(90)) for _ in range(60)]
    edited = [text[:i] + "X" + text[i + 1 :] for i in (0, 20, 150, 299)]
    rows += [text, text, *edited, "a" * 500, "ab" * 200, passage * 3, None, "", "short", "x" * 20, "x" * 21]
    return list(enumerate(rows)) + [(3, rows[3]), (None, rows[5]), (7, "another text under the same id, " + passage)]


@pytest.mark.parametrize("crowd", [2000, 3])
def test_equals_search_for_every_string(spark, monkeypatch, crowd):
    # Small steps and shards, so that texts, segments and shards are split.
    monkeypatch.setattr(byte_dedup, "STEP", 700)
    monkeypatch.setattr(byte_dedup, "SHARD_BYTES", 2000)
    monkeypatch.setattr(byte_dedup, "CROWD", crowd)
    rows = _texts(random.Random(crowd))
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as key", "1 as start").repartition(4)
    got = sorted(map(tuple, byte_dedup.without_repeated_bytes(table, window=20, anchor=7).collect()), key=str)
    assert got == _plain(rows, 20)


def test_no_rows(spark):
    assert byte_dedup.without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
