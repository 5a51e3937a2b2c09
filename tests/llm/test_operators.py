"""Corpus operators against brute force on small made-up tables, with null,
empty, repeated and tied rows and clashing extra columns."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchdown.llm import conversations, decontamination, exact_dedup, mixing, page_text, personal_data, quality, similarity_join, substring_dedup, toxicity

SCHEMA = "doc_id bigint, text string, label string, node string, size string, source string"


def table(spark, texts):
    """Made-up documents whose other columns carry names that operators use."""
    return spark.createDataFrame([(i, t, "x", None, "y", "ab"[i % 2]) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def made_up(seed, count=150):
    rng = random.Random(seed)
    base = [[rng.choice("abcdefghijkl") for _ in range(rng.choice([4, 15, 40, 70]))] for _ in range(8)]
    texts = []
    for _ in range(count):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice("abcd")
        texts.append(" ".join(words))
    return texts + [None, "", " \n", "a", "A", "É a", "é a", "a b " * 60]


@pytest.fixture(scope="module")
def texts():
    return made_up(5)


def test_exact_duplicates(spark, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(k).hexdigest()) for k, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(table(spark, texts)).collect()} == want
    assert exact_dedup.exact_duplicates(table(spark, ["a"]).limit(0)).count() == 0


def test_repeated_passages(spark, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        words = (t or "").split(" ") if (t or "").strip() else []
        words = [w for w in words if w.strip()]
        covered = set()
        for a in range(len(words) - substring_dedup.WINDOW + 1):
            window = tuple(words[a : a + substring_dedup.WINDOW])
            if window in seen:
                covered.update(range(a, a + substring_dedup.WINDOW))
            seen.add(window)
        want[i] = (len(words), len(covered), " ".join(w for j, w in enumerate(words) if j not in covered))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.without_repeats(table(spark, texts)).collect()}
    assert got == want


def test_similar_classes(spark, texts):
    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = similarity_join.near_duplicate_classes(table(spark, texts), n=3, percent=90).collect()
    assert {tuple(r) for r in got} == {(i, len(s), label[i]) for i, s in enumerate(sets)}


def test_benchmark_items_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    docs = table(spark, [f"x {item.upper()}! y", "so " + item.replace("quick", "quack"), item[:30], None, "", "nothing here"])
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(0, 1, 0), (1, 1, 1)}


def test_short_benchmark_items_match_whole_words(spark):
    docs = table(spark, ["a banana split", "banana split", "Split: bananas, plan A", "plan b"])
    bench = spark.createDataFrame([(1, "A."), (2, "an"), (3, "Plan")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.start) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(0, 1, 0), (2, 1, 19), (2, 3, 14), (3, 3, 0)}


def test_conversation_round_trip_and_branches(spark):
    # Made-up replies: two branches under one root, with control strings inside.
    odd = "<|end|> </s>[INST] ok [/INST] <\\|x"
    rows = [(1, 1, None, "user", odd, 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", odd, 5.0), (1, 4, 3, None, None, None), (2, 7, 7, "user", "ring", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = conversations.thread_conversations(messages).withColumn("turns", conversations.parse_turns(F.col("formatted"))).orderBy("branch_rank").collect()
    assert [(r.leaf_id, [tuple(t) for t in r.turns]) for r in found] == [
        (4, [("user", odd), ("assistant", odd), ("", "")]),
        (2, [("user", odd), ("assistant", "a")]),
    ]


def test_personal_data_spans(spark):
    # Made-up contact data; the card number is a published test number.
    text = "é a@b.co, 10.0.0.256 10.0.0.1, 4111 1111 1111 1111 +1 (555) 123-4567"
    rows = personal_data.personal_data(table(spark, [text, None, ""])).orderBy("doc_id").collect()
    exact = [(s.kind, text[s.start : s.end]) for s in rows[0].spans if s.base]
    assert exact == [("email", "a@b.co"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    assert rows[1].spans == rows[2].spans == []


def test_mixing_shares_overlapping_sources():
    assert mixing.capped_targets([100, 100, 5], [5, 2, 1]) == [pytest.approx(950 / 7), pytest.approx(380 / 7), 15.0]
    flows = mixing.route([(100, [0]), (50, [0, 1])], [100, 50])
    assert flows[0] == {0: 100} and flows[1] == {1: 50}


def test_page_text():
    page = "<nav><a href=x>Home</a></nav><article><h1>T&eacute;</h1><p>One\n two<p>x</article><div class='comments'><p>I disagree</div>"
    assert page_text.main_text(page) == "Té\nOne two\nx"
    assert page_text.main_text(None) == page_text.main_text("<a \"") == ""


def test_learned_scores(spark):
    # Made-up labels: one insult, and shouting as poor style.
    rng = random.Random(1)
    words = ["".join(rng.choice("aeiourstln") for _ in range(6)) for _ in range(300)]
    texts, labels = [], []
    for i in range(240):
        chosen = rng.sample(words, 12)
        toxic, poor = i % 6 == 0, i % 5 == 0
        texts.append(" ".join(chosen + ["idiot"] * toxic).upper() + "!!" if poor else " ".join(chosen + ["idiot"] * toxic))
        labels.append((i, int(not poor), int(toxic)))
    docs = table(spark, [*texts, "so 1d10t so", None, ""])
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, marks).collect()}
    assert all((scores[i] >= 0.3) == bool(t) for i, _, t in labels) and scores[240] >= 0.3 > scores[241]
    grades = {r.doc_id: r.at_least[0] for r in quality.graded(docs, quality.ratings(marks)).collect()}
    assert all((grades[i] >= 0.5) == bool(q) for i, q, _ in labels)
