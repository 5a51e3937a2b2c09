import random

import numpy as np
import pytest

from touchdown.llm import substring_dedup


def test_alike_hashes_are_no_repeat(spark):
    # Made-up passages of one window each: they share the run of words with the
    # smallest hash, and the lower half of the hash of the whole window.
    texts = [f"s3870 b c d e f g h i j k l m n o p q r s t{n}" for n in (25036, 84139)]
    docs = [spark.createDataFrame([(i, t)], "doc_id long, text string").coalesce(1) for i, t in enumerate(texts)]
    assert [r.n_removed for r in substring_dedup.without_repeats(docs[0].unionAll(docs[1])).collect()] == [0, 0]


def test_factors_run_as_long_as_both_texts_agree():
    # Letters of three made-up texts: the third repeats the second, which begins
    # like the first, so the first place of each letter changes within the factor.
    texts = [[1, 2, 3], [9, 2, 3, 4, 5], [9, 2, 3, 4, 5, 1, 2, 7]]
    letters = np.array(sum(texts, []), np.uint64)
    docs, starts = np.repeat([0, 1, 2], [3, 5, 8]), np.concatenate([np.arange(len(t)) for t in texts])
    begin, length, source, new = substring_dedup.parse(letters, docs, starts)
    assert list(zip(begin, length, source)) == [(4, 2, 1), (8, 5, 3), (13, 2, 0)]
    assert letters[new].tolist() == [1, 2, 3, 9, 4, 5, 7]


@pytest.fixture(scope="module")
def passages():
    """Made-up texts put together from shared passages, with runs of one word."""
    rng = random.Random(11)
    shared = [[f"w{rng.randrange(3000)}" for _ in range(rng.choice([19, 20, 21, 35, 90]))] for _ in range(25)]
    texts = []
    for _ in range(160):
        words = []
        for _ in range(rng.randint(0, 6)):
            piece = rng.choice(shared)
            words += rng.choice([piece, piece[rng.randrange(9) :], ["la"] * rng.randrange(60), [f"w{rng.randrange(3000)}" for _ in range(30)]])
        texts.append(words)
    return texts


@pytest.mark.parametrize("block_words, group_characters", [(1_500_000, 8_000_000), (700, 8_000_000), (700, 5_000)])
def test_every_repeated_window_stands_in_a_factor(spark, passages, monkeypatch, block_words, group_characters):
    """Small blocks make most windows meet only in the whole reference."""
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(passages)], "doc_id long, text string").repartition(4)
    index = substring_dedup._index

    def small_blocks(parts):
        def run(batches):
            substring_dedup.BLOCK_WORDS = block_words
            return index(parts)(batches)

        return run

    monkeypatch.setattr(substring_dedup, "_index", small_blocks)
    monkeypatch.setattr(substring_dedup, "GROUP_CHARACTERS", group_characters)
    covered = [set() for _ in passages]
    for f in substring_dedup.repeated_passages(docs).collect():
        assert (f.source_id, f.source_start) < (f.doc_id, f.start)
        assert passages[f.doc_id][f.start : f.stop] == passages[f.source_id][f.source_start : f.source_start + f.stop - f.start]
        covered[f.doc_id].update(range(f.start, f.stop))
    seen = set()
    for words, got in zip(passages, covered):
        want = set()
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                want.update(range(a, a + 20))
            seen.add(window)
        assert got == want


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, text), (3, text), (4, text), (None, text), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for frame in (docs.coalesce(1), docs.repartition(6)):
        got = [(r.doc_id, r.n_words, r.n_removed) for r in substring_dedup.without_repeats(frame).collect()]
        assert sorted(got, key=str) == sorted([(3, 40, 0), (3, 40, 0), (4, 40, 40), (None, 40, 0), (5, 0, 0), (6, 0, 0)], key=str)
