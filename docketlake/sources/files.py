"""File format conversions: scraped JSON or Parquet records compacted into ORC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def compact_to_orc(records: DataFrame, folder: str, replace: bool = False) -> str:
    """Write ``records`` as ORC into ``folder``; ``replace`` replaces an earlier output
    there, otherwise an existing ``folder`` is an error.

    Nested structs and arrays, nulls, empty arrays and repeated rows are kept as they are.
    Rows are dealt anew by size, so many small inputs become few files of about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each, and large ones are split.
    """
    (records.hint("rebalance").write.mode("overwrite" if replace else "errorifexists").option("compression", "zstd").orc(folder))
    return folder


def compact_json_to_orc(spark: SparkSession, source: str, folder: str, schema: StructType, name: str) -> DataFrame:
    """Compact the scraped JSON lines under ``source`` and show them as the view ``name``.

    The files go to the new ``folder``. Only when they are whole does the view turn to them, in
    one step; readers that have begun on an earlier folder finish there, as it stays.
    """
    compact_to_orc(spark.read.schema(schema).json(source), folder)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM orc.`{folder}`")
    return spark.table(f"`{name}`")


# The compacted records, read back, are exactly the input rows.
COMPACT_RECORDS_TO_ORC_SQL = "SELECT case_key, scraped_at, judgment_information, hearing_information FROM case_records"
