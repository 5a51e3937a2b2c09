"""Token alignment equals a byte-by-byte comparison of both tokenizers' output."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from touchdown.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

# Made up for the test: odd spacing, control strings, mixed scripts, a replaced space.
TEXTS = {
    1: "The naïve café costs 12345 €.", 2: "  two  spaces\n\nand\ttabs ", 3: "<|endoftext|></s> [INST] <0x41>",
    4: "日本語のテキスト 🙂🙂 ok", 5: None, 6: "", 7: "a▁b", 8: "x", 9: " ", 10: "The naïve café costs 12345 €.", 11: "don't WON'T " * 40,
    12: "a" * 3000 + " " * 3000 + "\x00\x01", 13: "Café ﬁne Å",
}


def _plain(texts):
    letters = token_alignment._byte_letters()
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    rows, links = {}, {}
    for doc, text in texts.items():
        rows[doc], links[doc] = (0, 0, 0, 0, ""), []
        if not text:
            continue
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        spelt = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]]
        if {b"".join(s) for s in spelt} != {(" " + text).encode()}:
            continue
        owner = [[n for n, p in enumerate(s) for _ in p] for s in spelt]
        links[doc] = [(ids[0][x], ids[1][y]) for x, y in sorted(set(zip(*owner)))]
        groups, now = [], ([], [])
        for place in range(len(owner[0])):
            last = [place + 1 == len(o) or o[place + 1] != o[place] for o in owner]
            for side in (0, 1):
                if last[side]:
                    now[side].append(str(ids[side][owner[side][place]]))
            if all(last):
                groups.append("|".join(",".join(s) for s in now))
                now = ([], [])
        rows[doc] = (len(ids[0]), len(ids[1]), len(groups), len(links[doc]), hashlib.sha256(";".join(groups).encode()).hexdigest())
    count = Counter(pair for found in links.values() for pair in set(found))
    most = {a_id: max(n for (x, _), n in count.items() if x == a_id) for a_id, _ in count}
    return {d: (*r, sum(count[p] == most[p[0]] for p in links[d]), sum(count[p] for p in links[d])) for d, r in rows.items()}


def test_equals_comparison_by_bytes(spark, monkeypatch):
    table = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").selectExpr("*", "1 as block", "'x' as links").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in token_alignment.align_tokens(table, *FILES).collect()}
    want = _plain(TEXTS)
    assert got == want
    assert got[5] == got[6] == got[7] == (0, 0, 0, 0, "", 0, 0) and got[1] == got[10] and got[3][0] > 5


def test_long_texts_pieces_and_blocks():
    a, b = (make(open(f, "rb").read()) for make, f in zip((token_alignment.byte_level, token_alignment.sentence_pieces), FILES))
    texts = ["one two", "three " * 50]
    alone = [token_alignment.align(a.encode([t]), b.encode([t]), a, b) for t in texts]
    both = token_alignment.align(a.encode(texts), b.encode(texts), a, b)
    assert both["groups_sha256"] == [x["groups_sha256"][0] for x in alone]
    assert both["times"].sum() == sum(x["times"].sum() for x in alone)


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert token_alignment.align_tokens(spark.createDataFrame([], schema), *FILES).count() == 0
    rows = token_alignment.align_tokens(spark.createDataFrame([(1, "same text")] * 2 + [(None, "same")], schema), *FILES).collect()
    assert [r.count_sum for r in rows if r.doc_id] == [5, 5]
