"""Writers for reports, deliveries and published tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, folder: str, header: bool = True, single_file: bool = False,
              order: Sequence[Column | str] | None = None, titles: Mapping[str, str] | None = None,
              replace: bool = False) -> str:
    """Write ``df`` as CSV into ``folder``.

    An existing ``folder`` is an error unless ``replace`` is set, in which case its
    contents are replaced.

    ``single_file`` produces one part file (for reports and recipient files), sorted within
    that file when ``order`` is given. ``titles`` renames columns on the way out. Outer
    spaces of cells are kept.
    """
    out = df
    if single_file:
        out = out.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order) if single_file else out.orderBy(*order)
    if titles:
        out = out.withColumnsRenamed(dict(titles))
    (out.write.mode("overwrite" if replace else "errorifexists").option("header", str(header).lower()).option("escape", '"')
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(folder))
    return folder


def with_row_index(df: DataFrame, order: Sequence[Column | str], name: str = "index") -> DataFrame:
    """A 0-based row index in ``order``, for small report tables written with an index."""
    from pyspark.sql import Window

    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)) - 1).select(name, *df.columns)


def save_table(spark: SparkSession, df: DataFrame, name: str, path: str, fmt: str = "parquet",
               replace: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` and register it in the catalog as table ``name`` at that path.

    An existing ``path`` is an error unless ``replace`` is set. A catalog entry of the
    same name is replaced (its files are left where they are).
    """
    df.write.mode("overwrite" if replace else "errorifexists").format(fmt).save(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)
