"""Streaming jobs run to completion over the tables of a data folder.

Each call streams the table's files with ``trigger(availableNow=True)`` into a fresh run
folder (with its own streaming checkpoint), waits for the stream to finish and returns
the table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlake.session import new_run_dir
from docketlake.sources.tables import read_table
from docketlake.streaming import jobs

SNAPSHOT_COLUMNS = ("scrape_id", "case_key", "scraped_at", "disposition", "date_disposed")


def case_snapshot_upsert(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current-state case table kept by merging streamed scrapes; one row per case."""
    run = new_run_dir(spark, "case_snapshot_upsert")
    stream = jobs.table_stream(spark, data_dir, "court_cases", max_files_per_trigger)
    jobs.stream_case_snapshots(stream, f"{run}/cases", f"{run}/checkpoint").awaitTermination()
    return jobs.current_rows(spark, f"{run}/cases").select(*SNAPSHOT_COLUMNS)


def streaming_daily_filings(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per state and day, eviction filings counted as docket lines stream in."""
    run = new_run_dir(spark, "streaming_daily_filings")
    stream = jobs.table_stream(spark, data_dir, "docket_lines", max_files_per_trigger)
    jobs.stream_daily_filings(stream, f"{run}/daily", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/daily")


def ingest_on_arrival(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed objects decided and published in arrival order by a restartable stream."""
    run = new_run_dir(spark, "ingest_on_arrival")
    files = jobs.table_stream(spark, data_dir, "landed_files", max_files_per_trigger)
    rows = read_table(spark, data_dir, "landed_rows")
    jobs.stream_ingest(files, rows, run, f"{run}/checkpoint").awaitTermination()
    return jobs.ingest_results(spark, run)


def ingest_uploads_on_arrival(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploaded files ingested from their bytes as they arrive: every published record."""
    run = new_run_dir(spark, "ingest_uploads_on_arrival")
    objects = jobs.table_stream(spark, data_dir, "landed_objects", max_files_per_trigger)
    jobs.stream_uploads(objects, run, f"{run}/checkpoint").awaitTermination()
    return jobs.uploaded_records(spark, run)
