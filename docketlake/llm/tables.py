"""Stored intermediate tables, row positions and expression helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.session import new_run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_BITS = 33


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in shared storage and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation. The
    shuffle files of the finished write are released at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order: Sequence[str], position: str = "position", total: str = "n_rows") -> DataFrame:
    """Add each row's place (from 0) in the order of the columns ``order``, and the row count.

    Rows are sorted by range, so no task sees more than its range. A row's place is its
    place within the range plus the sizes of the ranges before it. Ties may stand in any
    order among themselves. The columns ``row__at`` and ``range__no`` must be free.
    """
    placed = store(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("row__at", F.monotonically_increasing_id()),
        "numbered-rows",
    )
    placed = placed.withColumn("range__no", F.shiftright("row__at", _ROW_BITS))
    sizes = placed.groupBy("range__no").agg(F.count(F.lit(1)).alias("range__n"))
    # One row per range: small whatever the size of the data.
    bases = sizes.select(
        "range__no",
        F.coalesce(
            F.sum("range__n").over(Window.orderBy("range__no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("range__base"),
        F.sum("range__n").over(Window.partitionBy()).alias(total),
    )
    within = F.col("row__at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        placed.join(F.broadcast(bases), "range__no")
        .withColumn(position, F.col("range__base") + within)
        .drop("row__at", "range__no", "range__base")
    )


def with_row_key(df: DataFrame, key: str, text: str, name: str = "row_key") -> DataFrame:
    """Add ``name``, a number of its own for each row, in the order of the integer ``key``.

    Rows without a key come last. If all keys are there and differ, they serve themselves;
    otherwise the rows are numbered and stored, ties in the order of a hash of ``text``.
    """
    number = F.col(key).cast("bigint")
    if df.groupBy(number.alias("k")).count().where("k is null or count > 1").isEmpty():
        return df.withColumn(name, number)
    order = {"key__none": number.isNull(), "key__number": number, "text__hash": F.xxhash64(text), "row__tie": F.monotonically_increasing_id()}
    return number_rows(df.withColumns(order), list(order), name, "n__rows").drop(*order, "n__rows")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
