"""Main text of web pages, by classifying flat text blocks.

A page becomes a flat list of text blocks.  Each block is described by its own
word count and link density, those of its neighbours, and what its markup says
about it; a decision tree trained on a small labelled table decides which
blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is no text of the page; annotations repeat a formula
#: in another notation.
_SILENT = "script|style|noscript|template|iframe|object|svg|annotation-xml|annotation|canvas|audio|video|textarea|select|title"
#: Attributes may hold angle brackets in quotes.
_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
#: Silent elements that end at their own tag if it closes itself.
_SELF_CLOSING = rf"<(?:svg|annotation-xml|annotation)\b{_ATTRIBUTES}(?<=/)>"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|{_SELF_CLOSING}|<(?P<silent>{_SILENT})\b(?:{_ATTRIBUTES}|[^<>]*+)>.*?(?:</(?P=silent)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>{_ATTRIBUTES})>|<[!?/][^<>]*+>",
    re.S | re.I,
)
#: Elements inside a line of text; any other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    # Formulas.
    "maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Elements that hold other blocks.
CONTAINERS = frozenset("html head body nav header footer aside form article main section div ul ol dl table td tr tbody menu dialog figure blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements, and parts of class, id and role names, of what surrounds an article.
SURROUNDING = frozenset("head nav footer aside form menu dialog".split())
AROUND = frozenset(
    "ad ads advert adverts advertisement banner promo sponsor sponsored sidebar nav navigation navbar menu breadcrumb breadcrumbs foot footer masthead header "
    "comment comments respond replies cookie cookies consent notice alert popup modal newsletter subscribe share social related widget login search copyright "
    "contentinfo complementary".split()
)
#: Parts of such names that say nothing by themselves.
_PLAIN = frozenset("area bar block bottom box buttons container content form group inner left links list main outer page right section site top wrap wrapper".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "surrounding", "heading")
#: Labelled blocks, made up for training: the features above, then whether the
#: block belongs to the article.  ``links`` is the share of words inside links.
LABELLED = (
    # Running text without any hint from its markup.
    (60, 0.0, 45, 0.0, 70, 0.0, 0, 0, 0, 1), (35, 0.1, 80, 0.0, 50, 0.0, 0, 0, 0, 1), (120, 0.02, 6, 0.0, 4, 1.0, 0, 0, 0, 1),
    (18, 0.0, 40, 0.0, 55, 0.0, 0, 0, 0, 1), (5, 0.0, 60, 0.0, 48, 0.0, 0, 0, 0, 1), (8, 0.0, 30, 0.0, 25, 0.1, 0, 0, 0, 1),
    (25, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 1), (2, 0.0, 40, 0.0, 30, 0.0, 0, 0, 0, 1), (16, 0.0, 3, 1.0, 40, 0.0, 0, 0, 0, 1), (90, 0.3, 50, 0.1, 60, 0.0, 0, 0, 0, 1),
    (40, 0.0, 45, 0.0, 5, 1.0, 0, 0, 0, 1), (25, 0.0, 70, 0.0, 3, 1.0, 0, 0, 0, 1), (18, 0.1, 30, 0.0, 8, 0.9, 0, 0, 0, 1),
    # Link lists, labels and short notes without any hint.
    (3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0, 0), (12, 0.9, 3, 1.0, 10, 1.0, 0, 0, 0, 0), (2, 0.0, 3, 1.0, 1, 1.0, 0, 0, 0, 0),
    (4, 0.0, 2, 1.0, 3, 0.0, 0, 0, 0, 0), (30, 0.8, 4, 1.0, 25, 0.9, 0, 0, 0, 0), (6, 0.0, 5, 0.5, 2, 1.0, 0, 0, 0, 0),
    (3, 0.0, 4, 0.0, 0, 0.0, 0, 0, 0, 0), (1, 1.0, 80, 0.0, 90, 0.0, 0, 0, 0, 0),
    # Headings without any hint: they go with the text below them.
    (6, 0.0, 3, 1.0, 60, 0.0, 0, 0, 1, 1), (4, 0.0, 50, 0.0, 45, 0.0, 0, 0, 1, 1), (9, 0.0, 0, 0.0, 20, 0.0, 0, 0, 1, 1),
    (2, 0.0, 5, 0.0, 3, 1.0, 0, 0, 1, 0), (3, 0.0, 40, 0.0, 4, 1.0, 0, 0, 1, 0),
    # Inside an article, short blocks and lists of references count too.
    (1, 0.0, 6, 0.0, 3, 0.0, 1, 0, 0, 1), (4, 0.0, 3, 1.0, 2, 0.0, 1, 0, 1, 1), (70, 0.0, 60, 0.0, 40, 0.0, 1, 0, 0, 1),
    (5, 1.0, 30, 0.0, 4, 1.0, 1, 0, 0, 1), (12, 0.4, 2, 0.0, 0, 0.0, 1, 0, 0, 1), (2, 0.0, 0, 0.0, 90, 0.0, 1, 0, 1, 1),
    (80, 0.0, 2, 0.0, 3, 1.0, 1, 0, 0, 1), (3, 1.0, 80, 0.0, 0, 0.0, 1, 0, 0, 1), (2, 1.0, 3, 1.0, 2, 1.0, 1, 0, 0, 1), (1, 0.0, 2, 1.0, 1, 1.0, 1, 0, 0, 1),
    (3, 0.0, 40, 0.0, 4, 1.0, 1, 0, 1, 1), (2, 0.0, 5, 0.0, 3, 1.0, 1, 0, 1, 1), (30, 0.8, 4, 1.0, 25, 0.9, 1, 0, 0, 1), (4, 0.0, 2, 1.0, 3, 0.0, 1, 0, 0, 1),
    (1, 1.0, 80, 0.0, 90, 0.0, 1, 0, 0, 1), (3, 0.0, 4, 0.0, 0, 0.0, 1, 0, 0, 1), (6, 0.0, 5, 0.5, 2, 1.0, 1, 0, 0, 1), (12, 0.9, 3, 1.0, 10, 1.0, 1, 0, 0, 1),
    # What surrounds an article stays out, however long.
    (80, 0.0, 70, 0.0, 60, 0.0, 0, 1, 0, 0), (9, 0.0, 4, 1.0, 6, 0.0, 0, 1, 0, 0), (15, 0.0, 90, 0.0, 0, 0.0, 0, 1, 0, 0),
    (40, 0.1, 30, 0.0, 20, 0.2, 1, 1, 0, 0), (3, 1.0, 3, 1.0, 4, 1.0, 1, 1, 0, 0), (5, 0.0, 6, 0.0, 70, 0.0, 0, 1, 1, 0),
    (8, 0.0, 50, 0.0, 60, 0.0, 1, 1, 0, 0), (2, 0.0, 60, 0.0, 3, 1.0, 1, 1, 1, 0),
)

Tree = int | tuple[int, float, "Tree", "Tree"]


def train_tree(rows: Sequence[tuple[float, ...]], depth: int = 6) -> Tree:
    """A binary decision tree over labelled rows (features, then 0 or 1): a
    label, or (feature, threshold, tree up to it, tree above it)."""
    labels = [r[-1] for r in rows]
    majority = int(2 * sum(labels) >= len(labels))
    if depth == 0 or len(set(labels)) == 1:
        return majority

    def impurity(part: list[tuple[float, ...]]) -> float:
        yes = sum(r[-1] for r in part)
        return yes * (len(part) - yes) / len(part)

    best = (impurity(list(rows)), -1, 0.0)
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            split = impurity([r for r in rows if r[feature] <= cut]) + impurity([r for r in rows if r[feature] > cut])
            if split < best[0] - 1e-9:
                best = (split, feature, cut)
    _, feature, cut = best
    if feature < 0:
        return majority
    return feature, cut, train_tree([r for r in rows if r[feature] <= cut], depth - 1), train_tree([r for r in rows if r[feature] > cut], depth - 1)


def classify(tree: Tree, row: Sequence[float]) -> bool:
    while not isinstance(tree, int):
        feature, cut, low, high = tree
        tree = low if row[feature] <= cut else high
    return bool(tree)


@cache
def block_tree() -> Tree:
    return train_tree(LABELLED)


def names_surroundings(names: str) -> bool:
    """Whether a class, id or role name stands for what surrounds an article.  A
    name counts as a whole: ``share-price`` has a part that tells of something else."""
    for name in names.lower().split():
        parts = {p for p in re.split(r"[_-]+|\d+", name) if p} - _PLAIN
        if parts and parts <= AROUND:
            return True
    return False


def text_blocks(page: str) -> Iterator[tuple[str, int, int, bool, bool, bool]]:
    """(text, words, words in links, in article, in surroundings, heading) of
    every block with text, in page order."""
    parts: list[tuple[str, bool]] = []
    opened: list[tuple[str, bool, bool]] = []  # container, in article, in surroundings
    open_tags: Counter[str] = Counter()
    linked, heading, at = False, False, 0

    def block() -> Iterator[tuple[str, int, int, bool, bool, bool]]:
        # References are decoded over whole runs of text, so none is cut by a tag.
        words = " ".join("".join(p for p, _ in parts).split())
        if words:
            inside = sum(len(p.split()) for p, in_link in parts if in_link)
            article, around = opened[-1][1:] if opened else (False, False)
            yield words, words.count(" ") + 1, inside, article, around, heading
        parts.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append((html.unescape(page[at : token.start()]), linked))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            linked = not token["close"]
        elif tag in ("br", "mtd"):
            parts.append((" ", False))
        if tag in INLINE:
            continue
        yield from block()
        linked = False
        if tag in HEADINGS:
            heading = not token["close"]
        elif tag in CONTAINERS:
            heading = False
            if token["close"]:
                while open_tags[tag]:
                    last = opened.pop()[0]
                    open_tags[last] -= 1
                    if last == tag:
                        break
            elif not token["rest"].endswith("/"):
                article, around = opened[-1][1:] if opened else (False, False)
                named = " ".join("".join(n) for n in _NAMES.findall(token["rest"])) if tag not in ("html", "body") else ""
                around |= tag in SURROUNDING or tag == "header" and not article or tag not in ("article", "main") and names_surroundings(named)
                open_tags[tag] += 1
                opened.append((tag, article or tag in ("article", "main"), around))
        else:
            heading = False
    if at < len(page):
        parts.append((html.unescape(page[at:]), linked))
    yield from block()


def main_text(page: str | None) -> str:
    """The article's blocks, one per line."""
    blocks = list(text_blocks(page or ""))
    sizes = [(0, 0.0), *((words, min(1.0, inside / words)) for _, words, inside, *_ in blocks), (0, 0.0)]
    tree = block_tree()
    return "\n".join(
        text
        for i, (text, _, _, article, around, heading) in enumerate(blocks, 1)
        if classify(tree, (*sizes[i], *sizes[i - 1], *sizes[i + 1], article, around, heading))
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars.  Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by line
    breaks in page order.  A null or empty page, or one without an article, has
    an empty text; repeated rows repeat; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every stored page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
