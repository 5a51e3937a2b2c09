"""Reply trees to training conversations.

Iterative self-joins over message ids enumerate every path from a tree's root
to a leaf, doubling the distance they span each time.  The branches of a tree
are ranked by score, and each path is formatted as one conversation, with a
template whose control strings can be told from the same characters in a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.llm.scratch import Scratch

START, SAY, END = "<|start|>", "<|say|>", "<|end|>"
#: What follows "<" or "[" in a control string of this or another common chat
#: template.
_CONTROL = r"(?:\||/?s>|/?INST\]|/?SYS>)"
_BRACKET = r"([<\[])"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string.
    Backslashes already there are kept, so ``unescape`` restores any text."""
    return F.regexp_replace(text, _BRACKET + r"(\\*+)(?=" + _CONTROL + ")", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _BRACKET + r"\\(\\*+)(?=" + _CONTROL + ")", "$1$2")


def format_turns(turns: Column) -> Column:
    """An array of (role, text) as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(SAY), escape(t["text"]), F.lit(END))), "")


def parse_turns(formatted: Column) -> Column:
    """The (role, text) array that a formatted conversation holds."""
    pieces = F.split(formatted, r"<\|end\|>", -1)

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|say\|>", 2)
        role = F.substring(halves[0], F.lit(len(START) + 1), F.length(halves[0]))
        return F.struct(unescape(role).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def trained_text(turns: Column) -> Column:
    """All text under the loss mask: what the assistant says, end to end."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == TRAINED_ROLE), lambda t: t["text"]), "")


def _paths(scratch: Scratch, links: DataFrame, messages: DataFrame) -> DataFrame:
    """Every (tree_id, leaf_id, message_id, height): the messages on the way
    from a leaf (height 0) up to its root."""
    paths = messages.join(links.select("tree_id", F.col("parent_id").alias("message_id")), ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("bigint").alias("height")
    )
    most, step, jumps = messages.count(), 1, links
    while not jumps.isEmpty() and step <= most:
        # Heights below `step` are known; one jump from each gives those below 2 * step.
        up = jumps.select("tree_id", "message_id", F.col("parent_id").alias("above"))
        higher = paths.join(up, ["tree_id", "message_id"]).select("tree_id", "leaf_id", F.col("above").alias("message_id"), F.col("height") + step)
        paths = scratch.keep(f"paths{step}", paths.unionAll(higher))
        following = up.select("tree_id", F.col("message_id").alias("parent_id"), F.col("above").alias("next_id"))
        jumps = scratch.keep(f"jumps{step}", jumps.join(following, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("next_id").alias("parent_id")))
        step *= 2
    if step > most > 0 and not jumps.isEmpty():
        endless = paths.join(jumps, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf_id").distinct()
        paths = paths.join(endless, ["tree_id", "leaf_id"], "left_anti")
    return paths


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Format every root-to-leaf path of every reply tree.

    ``messages`` has tree_id, message_id, parent_id, role, text and score.  A
    message whose parent is null or absent is a root.  Of rows that share tree
    and message id, the smallest by parent, role, text and score counts.  Null
    roles and texts are empty, null scores 0, null ids their own value; a path
    that never reaches a root, because its replies form a ring, is left out.
    Returns tree_id, leaf_id, branch_rank (1 for the path with the highest
    summed score, then the longest, then the smallest leaf id), score, n_turns
    and formatted.  An empty table gives no rows; other columns are ignored.
    """
    scratch = Scratch(messages.sparkSession, "threads")
    clean = (
        messages.select(
            F.coalesce(F.col("tree_id").cast("bigint"), F.lit(-(2**63))).alias("tree_id"),
            F.coalesce(F.col("message_id").cast("bigint"), F.lit(-(2**63))).alias("message_id"),
            F.struct(
                F.col("parent_id").cast("bigint").alias("parent_id"),
                F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
            ).alias("said"),
        )
        .groupBy("tree_id", "message_id")
        .agg(F.min("said").alias("said"))
        .select("tree_id", "message_id", "said.*")
    )
    clean = scratch.keep("messages", clean)
    ids = clean.select("tree_id", "message_id")
    links = clean.where("parent_id is not null").select("tree_id", "message_id", "parent_id").join(
        ids.withColumnRenamed("message_id", "parent_id"), ["tree_id", "parent_id"], "left_semi"
    )
    paths = _paths(scratch, scratch.keep("links", links), ids)
    scores = clean.select("tree_id", "message_id", "score")
    branches = paths.join(scores, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("n_turns"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("n_turns"), "leaf_id")
    ranked = branches.withColumn("branch_rank", F.row_number().over(order))
    turns = (
        paths.join(clean.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("place"), "role", "text"))).alias("turns"))
    )
    return ranked.join(turns, ["tree_id", "leaf_id"]).select(
        "tree_id", "leaf_id", "branch_rank", "score", "n_turns", format_turns(F.col("turns")).alias("formatted")
    )


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as reply trees without branches: each
    row answers the one before it, by turn, then role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "turn", "role", "text", F.row_number().over(order).cast("bigint").alias("message_id"))
    return numbered.select(
        F.col("conv_id").alias("tree_id"), "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and read each back from its formatted form:
    turns, characters and digests of all turns and of the trained text."""
    turns = parse_turns(F.col("formatted"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        thread_conversations(linear_messages(conversations))
        .select(F.col("tree_id").alias("conv_id"), turns.alias("turns"), F.length("formatted").cast("bigint").alias("formatted_chars"))
        .withColumn("trained", trained_text(F.col("turns")))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(spoken, 256).alias("turns_sha256"),
            F.length("trained").cast("bigint").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
