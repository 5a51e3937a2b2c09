"""Mix overlapping sources to target weights by min-cost flow.

Documents are aggregated by membership pattern (the set of sources that list
them).  Words then flow from patterns to source quotas at least cost, where
each further repetition of a pattern costs more than the one before, and the
flow is turned back into a number of copies for every document by its place in
a seeded order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchdown.llm.scratch import Scratch
from touchdown.llm.words import WORD_PATTERN

#: Cost of taking a word for the first, second and third time.
REPEAT_COSTS = (0, 1, 3)
#: Weights given to the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Documents whose places in the seeded order are added up in one window.
RUN_DOCUMENTS = 1_000


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: int = len(REPEAT_COSTS)) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds ``most`` times
    its size, and what lies above goes to the others by weight."""
    total, capped = float(sum(sizes)), set()
    while True:
        open_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        left = total - sum(most * sizes[i] for i in capped)
        targets = [most * n if i in capped else left * w / open_weight for i, (n, w) in enumerate(zip(sizes, weights))]
        above = {i for i, n in enumerate(sizes) if i not in capped and targets[i] > most * n}
        if not above:
            return [float(t) for t in targets]
        capped |= above


def route(patterns: Sequence[tuple[int, Sequence[int]]], quotas: Sequence[float], costs: Sequence[float] = REPEAT_COSTS) -> list[dict[int, float]]:
    """Min-cost flow by successive cheapest paths.

    ``patterns`` holds (words, sources) and ``quotas`` the words each source
    wants.  Returns, per pattern, the words it gives to each source."""
    start, end = len(patterns) + len(quotas), len(patterns) + len(quotas) + 1
    graph: list[list[int]] = [[] for _ in range(end + 1)]
    edges: list[list[float]] = []  # from, to, capacity left, cost; the partner of edge i is i ^ 1

    def connect(a: int, b: int, capacity: float, cost: float) -> None:
        for x, y, c, k in ((a, b, capacity, cost), (b, a, 0.0, -cost)):
            graph[x].append(len(edges))
            edges.append([x, y, c, k])

    for p, (words, sources) in enumerate(patterns):
        for cost in costs:
            connect(start, p, float(words), cost)
        for s in sources:
            connect(p, len(patterns) + s, float("inf"), 0)
    for s, quota in enumerate(quotas):
        connect(len(patterns) + s, end, quota, 0)
    while True:
        best, via, queue = {start: 0.0}, {}, deque([start])
        while queue:
            x = queue.popleft()
            for i in graph[x]:
                _, y, left, cost = edges[i]
                if left > 1e-6 and best[x] + cost < best.get(y, float("inf")):
                    best[y], via[y] = best[x] + cost, i
                    queue.append(y)
        if end not in best:
            break
        path, x = [], end
        while x != start:
            path.append(via[x])
            x = edges[via[x]][0]
        amount = min(edges[i][2] for i in path)
        for i in path:
            edges[i][2] -= amount
            edges[i ^ 1][2] += amount
    flows: list[dict[int, float]] = [{} for _ in patterns]
    for i in range(0, len(edges), 2):
        a, b = edges[i][:2]
        if a < len(patterns) and edges[i + 1][2] > 0:
            flows[a][b - len(patterns)] = edges[i + 1][2]
    return flows


def mix(sized: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Choose how often each document enters the mix.

    ``sized`` has doc_id, size (words) and sources (array of source names, null
    for the unnamed one).  The first result has doc_id, size, sources, copies
    and routes (the source each copy counts for); the second has source, size
    and target.  A document with several sources can fill any of their quotas.
    The tables of patterns and sources have a row per combination in use and
    are solved on the driver; documents never are.  Equal input gives equal
    output.  Documents without words take part with size 0 and no effect.
    """
    spark = sized.sparkSession
    sized = sized.withColumn("sources", F.array_sort(F.array_distinct("sources")))
    grouped = sized.groupBy("sources").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")).collect()
    grouped.sort(key=lambda r: [(s is None, s or "") for s in r.sources])
    names = sorted({s for r in grouped for s in r.sources}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    sizes = [sum(r.words for r in grouped if s in r.sources) for s in names]
    shares = [weights[i % len(weights)] for i in range(len(names))]
    targets = capped_targets(sizes, shares) if names else []
    flows = route([(r.words, [place[s] for s in r.sources]) for r in grouped], targets)

    plan = []
    for r, flow in zip(grouped, flows):
        reached, upto = 0.0, []
        for s, words in sorted(flow.items()):
            reached += words
            upto.append((names[s], reached))
        plan.append((r.sources, int(r.words), r.docs // RUN_DOCUMENTS + 1, reached, upto))
    plan_df = spark.createDataFrame(plan, "sources array<string>, words bigint, runs bigint, wanted double, upto array<struct<source:string,words:double>>")
    source_df = spark.createDataFrame(list(zip(names, map(int, sizes), targets)), "source string, size bigint, target double")

    # A document's place is the number of words before it in the seeded order
    # of its pattern: those of earlier runs plus those before it in its run.
    key = F.xxhash64(F.lit(seed), "doc_id")
    placed = (
        sized.withColumn("pattern", F.xxhash64("sources"))
        .join(F.broadcast(plan_df.withColumn("pattern", F.xxhash64("sources")).drop("sources")), "pattern")
        .withColumn("key", key)
        .withColumn("run", F.pmod(F.shiftrightunsigned("key", 16), F.col("runs")))
    )
    run_words = placed.groupBy("pattern", "run").agg(F.sum("size").alias("run_words"))
    before = run_words.select(
        "pattern", "run",
        (F.sum("run_words").over(Window.partitionBy("pattern").orderBy("run")) - F.col("run_words")).alias("before"),
    )
    inside = F.sum("size").over(Window.partitionBy("pattern", "run").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("before") + F.col("inside") - F.col("size") / 2
    mixed = (
        placed.withColumn("inside", inside)
        .join(before, ["pattern", "run"])
        .withColumn("middles", F.transform(F.sequence(F.lit(0), F.lit(len(REPEAT_COSTS) - 1)), lambda c: c * F.col("words") + middle))
        .withColumn("middles", F.filter("middles", lambda m: (m < F.col("wanted")) & (F.col("size") > 0)))
        .select(
            "doc_id", "size", "sources",
            F.size("middles").alias("copies"),
            F.transform("middles", lambda m: F.filter("upto", lambda u: m < u["words"])[0]["source"]).alias("routes"),
        )
    )
    return mixed, source_df


def with_size(docs: DataFrame) -> DataFrame:
    """doc_id, size in words and sources of every row of ``docs``."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size"),
        F.array(F.col("source").cast("string")).alias("sources"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's
    size and target."""
    scratch = Scratch(spark, "mix")
    mixed, sources = mix(scratch.keep("sizes", with_size(spark.read.parquet(f"{folder}/documents.parquet"))))
    sources = sources.withColumnsRenamed({"size": "source_size"})
    return mixed.join(F.broadcast(sources), F.col("sources")[0].eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
