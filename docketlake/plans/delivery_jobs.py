"""The weekly delivery job and its parts, over the court tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import delivery as ops
from docketlake.operators import evictions as eviction_ops
from docketlake.operators.ordering import global_rank
from docketlake.session import new_run_dir
from docketlake.sources.ordered_files import write_ordered_csv
from docketlake.sources.tables import read_table, request_tables

HISTORY_COLUMNS = ("sent_on", "file_name", "surrogate_key")


def delivered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivery keys already sent, with first send date and file count."""
    return ops.delivered_keys(read_table(spark, data_dir, "sent_keys"))


def remove_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scrape whose delivery key was never sent."""
    cases = read_table(spark, data_dir, "court_cases").select(
        "scrape_id", "surrogate_key", "case_key", "date_filed", "case_number"
    )
    return ops.remove_delivered(cases, read_table(spark, data_dir, "sent_keys"))


def deliver(spark: SparkSession, cases: DataFrame, history_dir: str, out_dir: str,
            run_date: dt.date) -> DataFrame:
    """One delivery run: export unsent current rows and record their keys in the history.

    The export is one CSV with a header, in rank order, ``out_dir/<run_date>_delivery.csv/rows.csv``.
    The history is a Parquet table partitioned by ``run``; this run's keys go into
    ``run=<run_date>`` with dynamic partition overwrite, so a retried run replaces its
    own entry instead of adding a second one, and earlier entries are never rewritten. A run
    that delivers nothing leaves one row without a key, which clears what it had before.
    The returned rows are checkpointed before the history changes.
    """
    run = run_date.isoformat()
    file_name = f"{run}_delivery.csv"
    history = spark.read.parquet(history_dir).where(F.col("run") != run)
    pending = ops.pending_delivery(cases, history).checkpoint(eager=True)
    write_ordered_csv(pending, f"{out_dir}/{file_name}", ["rank"], titles=ops.recipient_headers(pending.columns))
    keys = pending.select("surrogate_key")
    if pending.isEmpty():
        keys = spark.createDataFrame([(None,)], "surrogate_key string")
    (keys.select(F.lit(run_date).alias("sent_on"), F.lit(file_name).alias("file_name"), "surrogate_key",
                    F.lit(run).alias("run"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(history_dir))
    return pending


def seed_history(spark: SparkSession, sent: DataFrame, history_dir: str, run: str = "initial") -> str:
    """Start a history table from earlier deliveries, kept together as one ``run`` entry."""
    sent.select(*HISTORY_COLUMNS, F.lit(run).alias("run")).write.partitionBy("run").parquet(history_dir)
    return history_dir


def incremental_delivery(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Deliver current case rows never sent before, starting from the recorded history.

    Each call works in a fresh run folder: the history is seeded from ``sent_keys``, the
    delivery file and the updated history are written there.
    """
    run_dir = new_run_dir(spark, "incremental_delivery")
    history_dir = seed_history(spark, read_table(spark, data_dir, "sent_keys"), f"{run_dir}/history")
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    return deliver(spark, read_table(spark, data_dir, "court_cases"), history_dir, f"{run_dir}/deliveries", run_date)


WEEKLY_RUNS = tuple(dt.date(2023, 4, 3) + dt.timedelta(weeks=week) for week in range(40))


def deliver_weeks(spark: SparkSession, cases: DataFrame, history_dir: str, out_dir: str, run_dates: Sequence[dt.date],
                  request: Column | None = None) -> DataFrame:
    """Run the deliveries of ``run_dates`` against the lasting history at ``history_dir``.

    Each run and request gets one CSV in rank order, ``out_dir/run_date=<date>/request=<name>/rows.csv``.
    The keys of each run replace that run's entry in the history; a run that delivers nothing
    leaves one row without a key. Repeating runs, together or one by one, delivers the same. A
    request that a repeated run no longer delivers keeps a file with a header only.
    """
    repeated = [d.isoformat() for d in run_dates]
    entries = spark.read.parquet(history_dir)
    history = entries.where(~F.col("run").isin(repeated))
    # One small row for each earlier file of the repeated runs.
    earlier = entries.where(F.col("run").isin(repeated) & F.col("surrogate_key").isNotNull()).select(
        F.col("sent_on").alias("run_date"), F.regexp_extract("file_name", "/request=(.*)$", 1).alias("request")).distinct()
    due = ops.weekly_deliveries(cases, history, run_dates, request).checkpoint(eager=True)
    titles = ops.recipient_headers(c for c in due.columns if c not in ("run_date", "request"))
    write_ordered_csv(due, out_dir, ["rank"], by=["run_date", "request"], titles=titles, also=earlier)
    runs = spark.createDataFrame([(d,) for d in run_dates], "run_date date")
    (runs.join(due.select("run_date", "request", "surrogate_key"), "run_date", "left")
     .select(F.col("run_date").alias("sent_on"),
             F.format_string("run_date=%s/request=%s", F.col("run_date").cast("string"), "request").alias("file_name"),
             "surrogate_key", F.col("run_date").cast("string").alias("run"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(history_dir))
    return due


def weekly_deliveries(spark: SparkSession, data_dir: str, run_dates: Sequence[dt.date] = WEEKLY_RUNS) -> DataFrame:
    """Weekly eviction deliveries per state, with one history that starts from ``sent_keys``."""
    run_dir = new_run_dir(spark, "weekly_deliveries")
    history_dir = seed_history(spark, read_table(spark, data_dir, "sent_keys"), f"{run_dir}/history")
    return deliver_weeks(spark, read_table(spark, data_dir, "court_cases"), history_dir, f"{run_dir}/deliveries", run_dates)


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered cases whose outcome has changed since they were sent."""
    return ops.delivery_corrections(read_table(spark, data_dir, "court_cases"), read_table(spark, data_dir, "sent_keys"))


REQUEST_COLUMNS = ("case_key", "surrogate_key", "case_number", "date_filed")


def stage_request_tables(spark: SparkSession, history: DataFrame, staging_dir: str, prefix: str = "request_",
                         include: Sequence[str] | None = None) -> DataFrame:
    """Stage a delivery for each request table of the warehouse, for inspection.

    Request tables are the catalog tables whose names start with ``prefix`` and, if given, end
    in one of ``include``; each may have columns of its own besides ``REQUEST_COLUMNS``. The
    rows whose key was never sent go into ``<staging_dir>/<table>/rows.csv`` with all columns,
    ranked by filing date, case number and keys. ``release_deliveries`` counts them as sent.
    Returns ``(request_table, rank)`` and ``REQUEST_COLUMNS`` of every staged row.
    """
    staged = spark.createDataFrame([], "request_table string, rank bigint, case_key string, surrogate_key string, case_number string, date_filed date")
    for name, table in request_tables(spark, prefix, include).items():
        due = global_rank(ops.remove_delivered(table, history), ["date_filed", "case_number", "surrogate_key", "case_key"])
        due = due.select("rank", *table.columns).checkpoint(eager=True)
        write_ordered_csv(due, f"{staging_dir}/{name}", ["rank"], titles=ops.recipient_headers(due.columns))
        staged = staged.unionByName(due.select(F.lit(name).alias("request_table"), "rank", *REQUEST_COLUMNS))
    return staged


def release_deliveries(staged: DataFrame, history_dir: str, sent_on: dt.date) -> None:
    """Record the keys of inspected deliveries in the history. Releasing a day again replaces
    what it had recorded."""
    (staged.select(F.lit(sent_on).alias("sent_on"), F.concat("request_table", F.lit("/rows.csv")).alias("file_name"),
                   "surrogate_key", F.lit(f"requests-{sent_on}").alias("run"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(history_dir))


def outreach_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly lists of newly evicted people with mailing addresses, one CSV a run."""
    lists = eviction_ops.outreach_lists(*[read_table(spark, data_dir, t) for t in ("court_cases", "case_parties", "place_names")]).checkpoint()
    write_ordered_csv(lists, new_run_dir(spark, "outreach_lists"), eviction_ops.OUTREACH_ORDER, by=["run_date"])
    return lists
