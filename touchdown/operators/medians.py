"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, step: float = 0.1) -> DataFrame:
    """``keys``, how many ``values`` each group has, and their ``median`` (the mean
    of the two middle values if their number is even).  Nulls and NaN are skipped;
    groups without a value or with a null key are left out.

    Values are counted in bins ``step`` wide.  The counts tell which bins hold the
    middle, and only those are put in order, so a group of any size is never
    sorted in one task."""
    keys = list(keys)
    bins = [*keys, "__bin"]
    usable = F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))
    counted = (
        rows.where(usable)
        .select(*keys, F.floor(F.col(value) / step).alias("__bin"), F.col(value).cast("double").alias("__value"))
        .groupBy(*bins, "__value").agg(F.count(F.lit(1)).alias("__n"))
    )
    group = Window.partitionBy(*keys)
    upto, total = F.col("__upto"), F.col("values")
    lower, upper = F.floor((total + 1) / 2), F.floor(total / 2) + 1
    middle = (
        counted.groupBy(*bins).agg(F.sum("__n").alias("__in_bin"))
        .select(*bins, "__in_bin", F.sum("__in_bin").over(group.orderBy("__bin")).alias("__upto"), F.sum("__in_bin").over(group).alias("values"))
        .where((upto >= lower) & (upto - F.col("__in_bin") < upper))
        .select(*bins, "values", (upto - F.col("__in_bin")).alias("__before"))
    )
    ordered = counted.join(middle, bins).withColumn(
        "__upto", F.col("__before") + F.sum("__n").over(Window.partitionBy(*bins).orderBy("__value"))
    )
    at = lambda rank: F.max(F.when((upto >= rank) & (upto - F.col("__n") < rank), F.col("__value")))
    return ordered.groupBy(*keys, "values").agg(((at(lower) + at(upper)) / 2).alias("median"))
