"""Reading the court tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data folder. Reads
are lazy, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COURT_TABLES = (
    "court_cases",
    "case_parties",
    "case_records",
    "sent_keys",
    "docket_lines",
    "party_tallies",
    "raw_addresses",
    "place_names",
    "renter_households",
    "court_reports",
    "landed_files",
    "landed_rows",
    "landed_objects",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def request_tables(spark: SparkSession, prefix: str, include: list[str] | None = None, where: str | None = None,
                   database: str | None = None) -> dict[str, DataFrame]:
    """Catalog tables whose names start with ``prefix`` (and, if given, end in one of
    ``include``), each optionally filtered by the SQL condition ``where``.

    Only table names come to the driver; each table stays a lazy DataFrame, so the
    condition is pushed into its scan.
    """
    names = [t.name for t in spark.catalog.listTables(database) if t.name.startswith(prefix)]
    if include is not None:
        names = [n for n in names if any(n.endswith(i) for i in include)]
    qualified = (lambda n: f"{database}.{n}") if database else (lambda n: n)
    tables = {}
    for n in sorted(names):
        df = spark.table(qualified(n))
        tables[n] = df.where(where) if where else df
    return tables
