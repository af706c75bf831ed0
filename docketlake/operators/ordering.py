"""Global ordering helpers that never route all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank",
                checkpoint: bool = True) -> DataFrame:
    """Add a 1-based position of each row in the total order ``order``.

    ``row_number()`` over an unpartitioned window would pull every row into one task.
    Instead the rows are range-partitioned by a sort, numbered inside each range, and each
    range is shifted by the sizes of the ranges before it (a tiny per-partition table).
    The tagged rows are checkpointed so the numbering and the range sizes come from one
    and the same partitioning, and the result survives the loss of an executor.
    ``order`` must be a total order (ties broken) for the ranks to be deterministic.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = df.sort(*cols).withColumn("_range", F.spark_partition_id())
    if checkpoint:
        tagged = tagged.checkpoint(eager=True)
    within = Window.partitionBy("_range").orderBy(*cols)
    numbered = tagged.withColumn("_pos", F.row_number().over(within))
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition of the sort: a broadcast of bounded size.
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("bigint"))
        .drop("_range", "_pos", "_offset")
    )


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add a 1-based position of each row within its group, in ``order``.

    The position in the whole table less that of the group's first row: a group that holds
    most rows is still numbered by many tasks. Group values must not be null.
    """
    ranked = global_rank(df, [*groups, *order], "_place")
    first = ranked.groupBy(*groups).agg(F.min("_place").alias("_first"))
    return ranked.join(first, list(groups)).withColumn(name, F.col("_place") - F.col("_first") + 1).drop("_place", "_first")


def first_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order``, for an explicitly requested sample of a table.

    Spark plans this as a per-partition top-n followed by a merge of those, so no task
    holds more than ``n`` rows.
    """
    return df.orderBy(*[F.col(c) if isinstance(c, str) else c for c in order]).limit(n)
