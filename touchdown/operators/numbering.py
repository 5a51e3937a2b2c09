"""Dense 1..n numbering without funnelling all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(
    df: DataFrame,
    id_col: str,
    order: Sequence[Column | str],
    bucket: Column,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1..n in ``order`` within each ``partition`` group.

    ``bucket`` must be a coarse, order-preserving key (for example the hour of
    the first order column).  Rows are numbered within their bucket, in
    parallel, and each bucket is shifted by the count of all earlier buckets.
    Only the per-bucket counts, one row per bucket, pass through a single
    window; their number is bounded by the time span, not the data volume.
    """
    partition = list(partition)
    b = df.withColumn("__bucket", bucket)
    counts = b.groupBy(*partition, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w_offset = Window.partitionBy(*partition).orderBy("__bucket")
    offsets = counts.select(
        *partition,
        "__bucket",
        F.coalesce(
            F.sum("__n").over(w_offset.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    w_rank = Window.partitionBy(*partition, "__bucket").orderBy(*order)
    ranked = b.withColumn("__rank", F.row_number().over(w_rank))
    return (
        ranked.join(offsets, [*partition, "__bucket"])
        .withColumn(id_col, (F.col("__offset") + F.col("__rank")).cast("bigint"))
        .drop("__bucket", "__rank", "__offset")
    )
