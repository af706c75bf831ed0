"""Streaming jobs: results equal the batch statements, whatever the arrival chunks, and a
restart in the middle neither loses nor repeats anything."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from docketlake.operators import landing as landing_ops
from docketlake.streaming import jobs
from tests.conftest import assert_same, duck


def _chunked_copy(src_dir: str, name: str, chunks: int, sort_by=None, seed: int = 5) -> tuple[str, list[str]]:
    """Split a table into chunk files written to a fresh folder; returns the folder and the
    chunk paths in arrival order (the first chunk is already in place)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by([(c, "ascending") for c in sort_by])
    else:
        import numpy as np

        table = table.take(np.random.default_rng(seed).permutation(table.num_rows))
    data_dir = tempfile.mkdtemp(prefix="stream-data-")
    staged = tempfile.mkdtemp(prefix="stream-staged-")
    os.makedirs(os.path.join(data_dir, f"{name}.parquet"))
    size = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    os.replace(paths[0], os.path.join(data_dir, f"{name}.parquet", "part-000.parquet"))
    return data_dir, paths[1:]


def _land(data_dir: str, name: str, paths: list[str]) -> None:
    for p in paths:
        os.replace(p, os.path.join(data_dir, f"{name}.parquet", os.path.basename(p)))


def test_case_snapshot_upsert_survives_restart(spark, sf_dir):
    data_dir, rest = _chunked_copy(sf_dir, "court_cases", 4)
    run = tempfile.mkdtemp(prefix="snap-")
    stream = jobs.table_stream(spark, data_dir, "court_cases", max_files_per_trigger=1)
    jobs.stream_case_snapshots(stream, f"{run}/cases", f"{run}/ck", compact_every=2).awaitTermination()
    _land(data_dir, "court_cases", rest)
    stream = jobs.table_stream(spark, data_dir, "court_cases", max_files_per_trigger=1)
    jobs.stream_case_snapshots(stream, f"{run}/cases", f"{run}/ck", compact_every=2).awaitTermination()
    got = jobs.current_rows(spark, f"{run}/cases").select("scrape_id", "case_key", "scraped_at", "disposition", "date_disposed")
    assert_same(got, duck(sf_dir), jobs.CASE_SNAPSHOT_UPSERT_SQL)


def test_merge_survives_an_interrupted_batch(spark, sf_dir):
    run = tempfile.mkdtemp(prefix="merge-")
    cases = spark.read.parquet(os.path.join(sf_dir, "court_cases.parquet"))
    parts = [cases.where(f"scrape_id % 3 = {i}") for i in range(3)]
    for i in (0, 1):
        jobs.merge_latest(parts[i], f"{run}/t", i, compact_every=2)
    # The third batch stops after some of its rows; its replay has to bring all of them.
    jobs.merge_latest(parts[2].where("scrape_id % 2 = 0"), f"{run}/t", 2, compact_every=2)
    for _ in range(2):
        jobs.merge_latest(parts[2], f"{run}/t", 2, compact_every=2)
    jobs.merge_latest(parts[1], f"{run}/t", 1, compact_every=2)
    got = jobs.current_rows(spark, f"{run}/t").select("scrape_id", "case_key", "scraped_at", "disposition", "date_disposed")
    assert_same(got, duck(sf_dir), jobs.CASE_SNAPSHOT_UPSERT_SQL)


def test_unreadable_target_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.current_rows(spark, str(tmp_path / "nothing"))


def test_daily_filings_survive_restart(spark, sf_dir):
    data_dir, rest = _chunked_copy(sf_dir, "docket_lines", 3)
    run = tempfile.mkdtemp(prefix="daily-")
    for batch in ([], rest):
        _land(data_dir, "docket_lines", batch)
        stream = jobs.table_stream(spark, data_dir, "docket_lines", max_files_per_trigger=1)
        jobs.stream_daily_filings(stream, f"{run}/daily", f"{run}/ck").awaitTermination()
    assert_same(spark.read.parquet(f"{run}/daily"), duck(sf_dir), jobs.STREAMING_DAILY_FILINGS_SQL)


def test_ingest_on_arrival_in_order_with_restart(spark, sf_dir):
    data_dir, rest = _chunked_copy(sf_dir, "landed_files", 3, sort_by=["modified", "path"])
    rows = spark.read.parquet(os.path.join(sf_dir, "landed_rows.parquet"))
    run = tempfile.mkdtemp(prefix="arrival-")
    for batch in ([], rest):
        _land(data_dir, "landed_files", batch)
        files = jobs.table_stream(spark, data_dir, "landed_files", max_files_per_trigger=1)
        jobs.stream_ingest(files, rows, run, f"{run}/ck").awaitTermination()
    got = jobs.ingest_results(spark, run)
    assert_same(got, duck(sf_dir), landing_ops.INGEST_ON_ARRIVAL_SQL)
    before = got.count()
    # Replaying the last batch rewrites its outputs instead of adding to them.
    last = spark.read.parquet(os.path.join(data_dir, "landed_files.parquet", "part-002.parquet"))
    jobs.ingest_batch(last, 2, rows, run)
    assert jobs.ingest_results(spark, run).count() == before
    tables = [t.name for t in spark.catalog.listTables() if t.name.startswith("src_")]
    assert tables
