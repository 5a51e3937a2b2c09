"""Personal data found by weak supervision.

Exact formats give the base spans.  Wider patterns propose further candidates,
and three labelers vote on every candidate: its format, a gazetteer of known
beginnings and endings, and the words before it.  Expectation-maximisation
estimates from the vote counts alone how reliable each labeler is, and the
resulting probabilities train a classifier of spans by their visible features.
Everything runs as column expressions; only the counts of vote patterns and
feature values, whose number is fixed by their definition, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm.scratch import Scratch

#: Kinds of the base spans, in the order that breaks ties between starts.  The
#: patterns start only where a run of their characters starts, and possessive
#: quantifiers keep long runs linear; neither changes what they match.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds that only the classifier adds.
WIDER_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?<!\+[0-9]{1,3} )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "secret": r"(?:(?:password|passwd|secret|token|api_?key) ?[=:] ?\"?[A-Za-z0-9_+/-]{12,}+\"?|(?<![A-Za-z0-9])AKIA[0-9A-Z]{12,}+)",
}
#: What known values begin or end with: card issuers, country calling codes,
#: mail domains, names of settings that hold a secret.
GAZETTEER = {
    "email": r"(?:com|org|net|edu|gov|io|de|fr|es|uk|it|eu)$",
    "ip": r"^(?!0|127\.|255\.|22[4-9]\.|23[0-9]\.|24[0-9]\.|25[0-5]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|33|34|39|44|49|351)[ (0-9]|\(?[2-9])",
    "secret": r"^(?:password|passwd|token|secret|AKIA)",
}
CUES = r"(?i)\b(?:mail|e-mail|contact|write|phone|call|tel|mobile|fax|card|visa|pay|account|ip|address|host|login|user|password|key)\b[^a-z]{0,4}$"
COUNTER_CUES = r"(?i)\b(?:version|section|chapter|isbn|issn|order|invoice|page|figure|example|release)\b[^a-z]{0,4}$"
#: Characters before a candidate that its context labeler reads.
CONTEXT = 24
EM_STEPS = 30
ACCEPTED = 0.5
LABELERS = ("format", "known", "context")
FEATURES = ("length", "digits", "marks", "edges")


def find_spans(text: Column, pattern: str) -> Column:
    """Every non-overlapping match as (start, value, before, after), in code
    points.  The text between matches gives the places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    step = F.zip_with(between, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    step = F.transform(step, lambda s, i: F.struct(s["gap"].alias("gap"), s["value"].alias("value"), F.left(F.get(between, i + 1), F.lit(1)).alias("after")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string,before:string,after:string>>").alias("spans"))

    def add(done: Column, s: Column) -> Column:
        place = done["at"] + F.length(s["gap"])
        span = F.struct(place.alias("start"), s["value"].alias("value"), F.right(s["gap"], F.lit(CONTEXT)).alias("before"), s["after"].alias("after"))
        return F.struct((place + F.length(s["value"])).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(step, lambda s: s["value"].isNotNull()), start, add)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_exact(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) < 4) & F.forall(
            F.split(value, r"\."), lambda p: F.coalesce(F.right(F.concat(F.lit("000"), p), F.lit(3)).try_cast("int"), F.lit(999)) <= 255
        )
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(kind == "email")


def _candidates(text: Column, kind: str, pattern: str, base: bool) -> Column:
    """Spans of one pattern with their votes (1 yes, 0 no, -1 none) and features."""

    def judge(s: Column) -> Column:
        value, digits = s["value"], F.length(_digits(s["value"]))
        exact = _is_exact(kind, value) if base else F.lit(False)
        plausible = exact | {"card": digits.between(13, 19), "ip": F.lit(False), "secret": F.lit(True)}.get(kind, digits >= (10 if kind == "phone" else 0))
        votes = (
            plausible.cast("int").alias("format"),
            value.rlike(GAZETTEER[kind]).cast("int").alias("known"),
            F.when(s["before"].rlike(CUES), 1).when(s["before"].rlike(COUNTER_CUES), 0).otherwise(-1).alias("context"),
        )
        features = (
            F.least(F.length(value), F.lit(40)).alias("length"),
            F.least(digits, F.lit(20)).alias("digits"),
            F.least(F.length(F.regexp_replace(value, "[0-9A-Za-z]", "")), F.lit(10)).alias("marks"),
            (s["before"].rlike(r"(?:^|[\s(\"'])$").cast("int") + 2 * (F.coalesce(s["after"], F.lit("")).rlike(r"^[\s,;)\"'.]?$")).cast("int")).alias("edges"),
        )
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(value)).alias("end"), exact.alias("base"), *votes, *features)

    # A text too short or without the mark that every match needs is not searched.
    needed = {"email": "@" if base else "[aA][tT]", "phone": r"\+[0-9]" if base else "[0-9]{4}", "secret": "[=:]|AKIA"}.get(kind, "[0-9]")
    spans = F.transform(find_spans(text, pattern), judge)
    if kind == "card":  # shorter digit runs are numbers of any sort
        spans = F.filter(spans, lambda s: s["digits"] >= 13)
    return F.when(text.rlike(needed), spans).otherwise(F.array().cast(_SPANS))


_SPANS = (
    "array<struct<kind:string,start:int,end:int,base:boolean,format:int,known:int,context:int,length:int,digits:int,marks:int,edges:int>>"
)


def reliabilities(patterns: list[tuple[str, tuple[int, ...], int]]) -> dict[tuple[str, tuple[int, ...]], float]:
    """Probability that a candidate is personal data, by kind and votes.

    ``patterns`` holds (kind, votes, count).  Expectation-maximisation of a
    two-class model in which labelers vote independently given the class; each
    kind has its own prior, and labelers share their reliabilities."""
    chance = {(k, v): 0.9 if sum(x == 1 for x in v) > sum(x == 0 for x in v) else 0.1 for k, v, _ in patterns}
    for _ in range(EM_STEPS):
        prior, votes = defaultdict(lambda: [1.0, 1.0]), defaultdict(lambda: 1.0)
        for kind, vote, count in patterns:
            for truth, weight in ((1, chance[kind, vote]), (0, 1 - chance[kind, vote])):
                prior[kind][truth] += count * weight
                for labeler, x in enumerate(vote):
                    votes[labeler, truth, x] += count * weight
        for kind, vote, _ in patterns:
            score = math.log(prior[kind][1] / prior[kind][0])
            for labeler, x in enumerate(vote):
                if x >= 0:
                    yes, no = ((votes[labeler, t, x]) / (votes[labeler, t, 0] + votes[labeler, t, 1]) for t in (1, 0))
                    score += math.log(yes / no)
            chance[kind, vote] = 1 / (1 + math.exp(-max(-30.0, min(30.0, score))))
    return chance


def _classifier(spans: DataFrame) -> dict[str, float]:
    """Log-odds of every (kind, feature, value), from the estimated chances."""
    votes = spans.groupBy("kind", *LABELERS).agg(F.count(F.lit(1)).alias("n")).collect()
    chance = reliabilities([(r.kind, tuple(r[v] for v in LABELERS), r.n) for r in votes])
    if not chance:
        return {}
    pairs = [x for (kind, vote), p in sorted(chance.items()) for x in (F.lit("|".join(map(str, (kind, *vote)))), F.lit(p))]
    key = F.concat_ws("|", "kind", *LABELERS)
    values = F.explode(F.array(F.struct(F.lit("").alias("feature"), F.lit(0).alias("value")), *(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES)))
    counted = (
        spans.withColumn("chance", F.create_map(*pairs)[key])
        .groupBy("kind", "chance", *FEATURES).agg(F.count(F.lit(1)).alias("n"))
        .select("kind", "chance", "n", values.alias("f"))
        .groupBy("kind", "f.feature", "f.value")
        .agg(F.sum(F.col("n") * F.col("chance")).alias("yes"), F.sum(F.col("n") * (1 - F.col("chance"))).alias("no"))
        .collect()
    )
    total = {r.kind: (r.yes, r.no) for r in counted if not r.feature}
    weights = {}
    for r in counted:
        yes, no = total[r.kind]
        weights[f"{r.kind}|{r.feature}|{r.value}"] = (
            math.log((r.yes + 1) / (yes + 2)) - math.log((r.no + 1) / (no + 2)) if r.feature else math.log((yes + 1) / (no + 1))
        )
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text).

    Returns doc_id and spans, an array of (kind, start, end, base) ordered by
    start and kind; places count code points and ends are exclusive.  Spans of
    an exact format are always there (``base``); others if the classifier finds
    them likelier personal than not and no exact span overlaps them.  Null and
    empty texts have no spans; repeated rows repeat; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = [_candidates(text, k, p, True) for k, p in BASE_PATTERNS.items()] + [_candidates(text, k, p, False) for k, p in WIDER_PATTERNS.items()]
    scratch = Scratch(docs.sparkSession, "personal")
    spotted = scratch.keep("candidates", docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.concat(*found).alias("found")))
    weights = _classifier(spotted.select(F.explode("found").alias("s")).select("s.*"))
    table = F.create_map(*[x for k, w in sorted(weights.items()) for x in (F.lit(k), F.lit(w))]) if weights else F.create_map().cast("map<string,double>")

    def score(s: Column) -> Column:
        parts = [F.coalesce(F.col("weights")[F.concat_ws("|", s["kind"], F.lit(f), s[f] if f else F.lit(0))], F.lit(0.0)) for f in ("", *FEATURES)]
        return sum(parts[1:], parts[0])

    base = F.filter("found", lambda s: s["base"])
    added = F.filter(
        "found",
        lambda s: ~s["base"]
        & (score(s) > math.log(ACCEPTED / (1 - ACCEPTED)))
        & ~F.exists("exact", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    rank = F.create_map(*[x for i, k in enumerate((*BASE_PATTERNS, "secret")) for x in (F.lit(k), F.lit(i))])
    ordered = F.array_sort(F.transform(F.concat("exact", "added"), lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["base"].alias("base"))))
    none = F.size("found") == 0
    return (
        spotted.withColumn("weights", table).withColumn("exact", base).withColumn("added", F.when(none, F.col("found")).otherwise(added))
        .select("doc_id", F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans"))
    )


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    exact = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter(exact, _of_kind(k))).cast("bigint").alias(f"n_{k}") for k in BASE_PATTERNS]
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *counts, F.sha2(written(exact), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
