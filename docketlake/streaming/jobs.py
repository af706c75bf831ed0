"""Structured Streaming jobs over arriving files.

* ``stream_case_snapshots``: merges arriving case scrapes into a current-state table.
* ``stream_daily_filings``: keeps per-day eviction filing counts current.
* ``stream_ingest``: decides landed objects in arrival order and publishes accepted ones.
* ``stream_uploads``: the same from the bytes of uploaded files.

Each job keeps its progress in a streaming checkpoint, so a restart resumes after the
last finished micro-batch. ``foreachBatch`` is at-least-once, so every write a batch makes
is keyed so that replaying the batch rewrites the same output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import landing as landing_ops
from docketlake.operators.cases import latest_per_key
from docketlake.operators.series import PROFILES, filed_date, is_eviction_line
from docketlake.sources.landing import read_objects, relative_path
from docketlake.sources.publishing import publish, read_or_none


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of table ``name`` in ``data_dir``
    (``<name>.parquet`` itself, or files added under that name)."""
    from docketlake.sources.tables import table_path

    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob lets the same source pick up one file or a folder of files.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


# ---------------------------------------------------------------------------------------
# Current-state case table
# ---------------------------------------------------------------------------------------


CASE_ORDER = ("scraped_at", "scrape_id")


def merge_latest(batch: DataFrame, target: str, batch_id: int, key: str = "case_key", order=CASE_ORDER,
                 compact_every: int = 32) -> None:
    """Merge ``batch`` into the table at ``target``, which ``current_rows`` reads.

    A batch writes only its own latest row per key, in a slot of its own, so its cost is its
    own size and a replay replaces just that slot: a crash at any point loses nothing that
    earlier batches wrote. Every ``compact_every`` batches the rows so far are reduced to one
    per key, from which readers start. Slots are used again, those of batches once two more
    compactions are due and those of compactions in turn: storage stays within two copies of
    the table and the last batches. What a reader has begun with stays for at least
    ``compact_every`` batches, and the compaction before the last one until the next.
    """
    spark = batch.sparkSession
    latest = latest_per_key(batch, key, list(order)).withColumn("batch", F.lit(batch_id))
    # Another value of compact_every gets slots of its own, so it overwrites nothing.
    _replace_slot(latest, f"{target}/batches", f"{compact_every}-{batch_id % (2 * compact_every)}")
    if (batch_id + 1) % compact_every == 0:
        compacted = current_rows(spark, target, key, order, batch_id).withColumn("upto", F.lit(batch_id))
        _replace_slot(compacted, f"{target}/compacted", f"{compact_every}-{(batch_id + 1) // compact_every % 2}")


def _replace_slot(rows: DataFrame, path: str, slot: str) -> None:
    (rows.withColumn("slot", F.lit(slot)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path))


def current_rows(spark: SparkSession, target: str, key: str = "case_key", order=CASE_ORDER,
                 last_batch: int | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` among the merged batches, up to
    ``last_batch`` if given. A target that no batch has reached is an error."""
    rows = spark.read.parquet(f"{target}/batches")
    if last_batch is not None:
        rows = rows.where(F.col("batch") <= last_batch)
    compacted = read_or_none(spark, f"{target}/compacted")
    if compacted is not None:
        if last_batch is not None:
            compacted = compacted.where(F.col("upto") < last_batch)
        upto = compacted.agg(F.max("upto")).first()[0]
        if upto is not None:
            rows = rows.where(F.col("batch") > upto).drop("batch").unionByName(
                compacted.where(F.col("upto") == upto).drop("upto"))
    return latest_per_key(rows.drop("batch", "slot"), key, list(order))


def stream_case_snapshots(cases: DataFrame, target: str, checkpoint: str, compact_every: int = 32):
    """Start merging a stream of case scrapes into the current-state table at ``target``."""
    return (
        cases.writeStream
        .foreachBatch(lambda df, batch_id: merge_latest(df, target, batch_id, compact_every=compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------------------------------
# Daily eviction filings
# ---------------------------------------------------------------------------------------


def eviction_filings(lines: DataFrame) -> DataFrame:
    """Eviction lines of every profiled state as ``(state, filed_date)``."""
    test = F.lit(False)
    for p in PROFILES.values():
        test = test | ((F.col("state") == p.state) & is_eviction_line(p))
    return lines.where(test).select("state", filed_date().alias("filed_date"))


def stream_daily_filings(lines: DataFrame, table: str, checkpoint: str):
    """Start counting eviction lines per state and day; the whole count table is
    rewritten after every batch.

    The counts are a streaming aggregation whose state lives in the checkpoint, so each
    line is counted once across restarts. There is no watermark: a line for an old day
    still updates that day. The state is one row per state and day, so it stays small.
    """
    counts = eviction_filings(lines).groupBy("state", "filed_date").agg(F.count(F.lit(1)).alias("filings"))

    def write(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(table)

    return (
        counts.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


# ---------------------------------------------------------------------------------------
# Ingest on arrival
# ---------------------------------------------------------------------------------------


def _state_before(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    log = read_or_none(spark, f"{out_dir}/state_log")
    if log is None:
        return None
    last = log.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).collect()[0][0]
    if last is None:
        return None
    return spark.read.parquet(f"{out_dir}/state/batch_id={last}")


def decide_arrivals(batch: DataFrame, state: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Verdicts for a batch of arrivals, given the per-directory state of earlier batches.

    State per directory: ``baseline_header`` (of its first arrived CSV) and ``deviants``
    (arrived CSVs whose header is not exactly the baseline). Inside the batch, arrivals
    are ordered by modified time, then path. Returns the verdicts and the new state.
    """
    spark = batch.sparkSession
    if state is None:
        state = spark.createDataFrame([], "directory string, baseline_header array<string>, deviants bigint")
    files = batch.withColumn("directory", landing_ops.directory_of("path"))
    csv, place = files.where(landing_ops.is_csv("path")), F.struct("modified", "path")
    # Everything about a directory fits one row, so none has to be gone through in one task.
    first = csv.groupBy("directory").agg(F.min_by("header", place).alias("first_header"))
    before = first.join(state.withColumn("known", F.lit(True)), "directory", "left").select(
        "directory", F.when(F.col("known"), F.col("baseline_header")).otherwise(F.col("first_header")).alias("baseline_header"),
        F.coalesce("deviants", F.lit(0)).alias("deviants"))
    judged = csv.join(before, "directory").withColumn("deviant", ~F.col("header").eqNullSafe(F.col("baseline_header")))
    here = judged.where("deviant").groupBy("directory").agg(F.min(place).alias("first_deviant"), F.count(F.lit(1)).alias("more"))
    reason = (
        F.when(~landing_ops.underscored(F.col("header")).eqNullSafe(landing_ops.underscored(F.col("baseline_header"))),
               F.lit(landing_ops.SCHEMA_MISMATCH))
        .when((F.col("deviants") > 0) | (F.col("first_deviant") < place), F.lit(landing_ops.INCONSISTENT))
    )
    decided = judged.join(here, "directory", "left").select("path", "directory", reason.alias("reason"))
    non_csv = files.where(~landing_ops.is_csv("path")).select(
        "path", "directory", F.lit(landing_ops.NOT_CSV).alias("reason")
    )
    verdicts = decided.unionByName(non_csv).select("path", "directory", F.col("reason").isNull().alias("accepted"), "reason")
    touched = before.join(here, "directory", "left").select(
        "directory", "baseline_header", (F.col("deviants") + F.coalesce("more", F.lit(0))).alias("deviants"))
    return verdicts, state.join(touched.select("directory"), "directory", "left_anti").unionByName(touched)


def ingest_batch(batch: DataFrame, batch_id: int, rows: DataFrame, out_dir: str, unreadable: DataFrame | None = None) -> None:
    """Decide one micro-batch of landed objects, publish accepted rows and record all.

    ``unreadable`` holds verdicts of files that are rejected already and don't count when
    others are judged. Every output of the batch is written under its batch id (verdicts,
    rejections, the state after it), so a replayed batch overwrites its own outputs.
    """
    spark = batch.sparkSession
    state = _state_before(spark, out_dir, batch_id)
    verdicts, new_state = decide_arrivals(batch, state)
    if unreadable is not None:
        verdicts = verdicts.unionByName(unreadable)
    verdicts = verdicts.checkpoint(eager=True)
    new_state = new_state.checkpoint(eager=True)
    dyn = {"partitionOverwriteMode": "dynamic"}
    (verdicts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(**dyn)
     .partitionBy("batch_id").parquet(f"{out_dir}/verdicts"))
    (verdicts.where(~F.col("accepted")).select("path", "directory", "reason").withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").options(**dyn).partitionBy("batch_id").parquet(f"{out_dir}/rejections"))
    accepted = verdicts.where("accepted").select("path", "directory")
    publish(spark, accepted, new_state.select("directory", "baseline_header"), rows, out_dir)
    new_state.write.mode("overwrite").parquet(f"{out_dir}/state/batch_id={batch_id}")
    (spark.createDataFrame([(batch_id,)], "batch_id bigint").withColumn("committed_at", F.current_timestamp())
     .write.mode("overwrite").options(**dyn).partitionBy("batch_id").parquet(f"{out_dir}/state_log"))


def stream_ingest(files: DataFrame, rows: DataFrame, out_dir: str, checkpoint: str):
    """Start deciding and publishing landed objects as they arrive."""
    return (
        files.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, rows, out_dir))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def ingest_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final verdicts of all batches: one row per object."""
    return spark.read.parquet(f"{out_dir}/verdicts").select("path", "directory", "accepted", "reason")


def upload_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files that arrive under ``folder``, with their bytes.

    Paths are relative to ``folder``. Files are taken by modification time. Names that start
XX    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        relative_path("path", folder).alias("path"), F.col("modificationTime").alias("modified"), "content")


def ingest_uploads(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse, decide and publish one micro-batch of uploaded files ``(path, modified, content)``.

    Only the batch's own files are read. Their records are kept under the batch id.
    """
    records, sound, unreadable = read_objects(batch, f"{out_dir}/records/batch_id={batch_id}")
    ingest_batch(sound, batch_id, records.where("line_no > 1"), out_dir, unreadable)


def stream_uploads(objects: DataFrame, out_dir: str, checkpoint: str):
    """Start ingesting uploaded files as they arrive; rejected ones stay where they are."""
    return (
        objects.writeStream.foreachBatch(lambda df, batch_id: ingest_uploads(df, batch_id, out_dir))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def uploaded_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every published record, ``(path, line_no, columns, cells)``, aligned to its directory's
    baseline. Of a file that was uploaded again, the last accepted upload counts."""
    verdicts = spark.read.parquet(f"{out_dir}/verdicts").where("accepted")
    accepted = verdicts.groupBy("path", "directory").agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.parquet(f"{out_dir}/records").where("line_no > 1").join(accepted, ["path", "batch_id"], "left_semi")
    last = spark.read.parquet(f"{out_dir}/state_log").agg(F.max("batch_id")).first()[0]
    baselines = spark.read.parquet(f"{out_dir}/state/batch_id={last}").select("directory", "baseline_header")
    return landing_ops.align_to_baseline(rows, accepted.select("path", "directory"), baselines).select("path", "line_no", "columns", "cells")


CASE_SNAPSHOT_UPSERT_SQL = """
SELECT scrape_id, case_key, scraped_at, disposition, date_disposed FROM court_cases
QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY scraped_at DESC, scrape_id DESC) = 1
"""

STREAMING_DAILY_FILINGS_SQL = """
SELECT state, make_date(year, month, day) AS filed_date, count(*) AS filings FROM docket_lines
WHERE (state = 'DE' AND coalesce((substr(case_description, 11, 4) = 'JP13' OR substr(case_description, 11, 3) = 'JP9')
                                 AND contains(case_description, '61 - JP LANDLORD TENANT'), false))
   OR (state = 'SC' AND coalesce(contains(case_information, 'Rule to Vacate'), false))
GROUP BY ALL
"""
