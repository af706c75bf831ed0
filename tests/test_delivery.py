"""Delivery: history keys, anti join, ranked export and a repeat run that finds nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from docketlake.operators import cases as case_ops
from docketlake.operators import delivery as ops
from docketlake.plans import case_jobs, delivery_jobs
from docketlake.sources.tables import read_table
from tests.conftest import assert_same, duck


def test_delivered_keys_matches_sql(spark, sf_dir):
    assert_same(delivery_jobs.delivered_keys(spark, sf_dir), duck(sf_dir), ops.DELIVERED_KEYS_SQL)


def test_remove_delivered_matches_sql(spark, sf_dir):
    assert_same(delivery_jobs.remove_delivered(spark, sf_dir), duck(sf_dir), ops.REMOVE_DELIVERED_SQL)


def test_incremental_delivery_matches_sql_and_second_run_is_empty(spark, sf_dir):
    run_dir = tempfile.mkdtemp(prefix="delivery-test-")
    history = delivery_jobs.seed_history(spark, read_table(spark, sf_dir, "sent_keys"), f"{run_dir}/history")
    cases = read_table(spark, sf_dir, "court_cases")
    first = delivery_jobs.deliver(spark, cases, history, f"{run_dir}/out", dt.date(2024, 1, 1))
    assert_same(first, duck(sf_dir), ops.INCREMENTAL_DELIVERY_SQL)
    again = delivery_jobs.deliver(spark, cases, history, f"{run_dir}/out", dt.date(2024, 1, 8))
    assert again.count() == 0
    # A retried first run replaces its own history entry and delivers the same rows.
    retry = delivery_jobs.deliver(spark, cases, history, f"{run_dir}/out", dt.date(2024, 1, 1))
    assert retry.count() == first.count()
    hist = spark.read.parquet(history)
    assert hist.where("run = '2024-01-01'").count() == first.count()
    assert hist.where("run = 'initial'").count() == read_table(spark, sf_dir, "sent_keys").count()
    export = f"{run_dir}/out/{hist.where("run = '2024-01-01'").first()['file_name']}"
    files = [f for f in os.listdir(export) if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{export}/{files[0]}") as fh:
        header = fh.readline().strip().split(",")
    assert header[:2] == ["Rank", "Surrogate Key"]


def test_retry_with_nothing_pending_clears_its_keys(spark, sf_dir):
    run_dir = tempfile.mkdtemp(prefix="delivery-test-")
    cases = read_table(spark, sf_dir, "court_cases").limit(50)
    none = spark.createDataFrame([], "sent_on date, file_name string, surrogate_key string")
    seed = none.union(spark.createDataFrame([(None, None, None)], none.schema))
    history = delivery_jobs.seed_history(spark, seed, f"{run_dir}/history")
    day = dt.date(2024, 1, 1)
    assert delivery_jobs.deliver(spark, cases, history, f"{run_dir}/out", day).count() > 0
    assert delivery_jobs.deliver(spark, cases.where("false"), history, f"{run_dir}/out", day).count() == 0
    assert spark.read.parquet(history).where("surrogate_key is not null").count() == 0


def test_remove_delivered_keeps_the_column_order(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "scrape_id int, surrogate_key string")
    left = ops.remove_delivered(rows, rows.where("scrape_id = 1"))
    assert left.columns == rows.columns and [tuple(r) for r in left.collect()] == [(2, "b")]


def test_remove_delivered_small_case(spark):
    rows = spark.createDataFrame([("a",), ("c",), ("c",), (None,)], "surrogate_key string")
    hist = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "surrogate_key string")
    got = sorted((r[0] or "") for r in ops.remove_delivered(rows, hist).collect())
    assert got == ["", "c", "c"]


def test_global_rank_is_dense_and_ordered(spark):
    from docketlake.operators.ordering import global_rank

    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 5000 AS k").repartition(7)
    ranked = global_rank(df, ["k"], "rank").collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    assert all(r["rank"] == r["k"] + 1 for r in ranked)


def test_default_judgment_fees_matches_sql(spark, sf_dir):
    assert_same(case_jobs.default_judgment_fees(spark, sf_dir), duck(sf_dir), case_ops.DEFAULT_JUDGMENT_FEES_SQL)
