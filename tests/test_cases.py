"""Case roll-ups against their DuckDB statements, plus small hand-built edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docketlake.operators import cases as ops
from docketlake.plans import case_jobs
from tests.conftest import assert_same, duck


def test_dedupe_cases_matches_sql(spark, sf_dir):
    assert_same(case_jobs.dedupe_cases(spark, sf_dir), duck(sf_dir), ops.DEDUPE_CASES_SQL)


def test_classify_cases_matches_sql(spark, sf_dir):
    assert_same(case_jobs.classify_cases(spark, sf_dir), duck(sf_dir), ops.CLASSIFY_CASES_SQL)


def test_ordered_party_arrays_matches_sql(spark, sf_dir):
    assert_same(case_jobs.ordered_party_arrays(spark, sf_dir), duck(sf_dir), ops.ORDERED_PARTY_ARRAYS_SQL)


def test_case_attorney_fees_matches_sql(spark, sf_dir):
    assert_same(case_jobs.case_attorney_fees(spark, sf_dir), duck(sf_dir), ops.CASE_ATTORNEY_FEES_SQL)


def test_case_flags_matches_sql(spark, sf_dir):
    assert_same(case_jobs.case_flags(spark, sf_dir), duck(sf_dir), ops.CASE_FLAGS_SQL)


def test_label_parties_matches_sql(spark, sf_dir):
    assert_same(case_jobs.label_parties(spark, sf_dir), duck(sf_dir), ops.LABEL_PARTIES_SQL)


def test_classify_edge_cases(spark):
    rows = [
        ("a", "defendant", "person", 0.9),
        ("b", "defendant", "person", 0.89),
        ("c", "defendant", None, None),
        ("c", "defendant", None, None),
        ("d", "plaintiff", "entity", 0.1),
        ("e", "defendant", "entity", 0.95),
    ]
    df = spark.createDataFrame(rows, "case_key string, party_type string, party_label string, party_label_score double")
    got = {r.case_key: (r.eviction_type, r.eviction_type_certainty) for r in ops.classify_cases(df).collect()}
    assert got == {
        "a": ("non-commercial", "certain"),
        "b": ("non-commercial", "uncertain"),
        "c": ("non-commercial", "certain"),
        "e": ("commercial", "certain"),
    }


def test_latest_cases_prefers_later_scrape_then_larger_id(spark):
    t = dt.datetime
    rows = [
        (1, "k", t(2020, 1, 1), "old"),
        (2, "k", t(2022, 1, 1), "new"),
        (3, "k", t(2021, 1, 1), "late arrival"),
        (4, "j", t(2020, 1, 1), "tie small"),
        (5, "j", t(2020, 1, 1), "tie large"),
    ]
    df = spark.createDataFrame(rows, "scrape_id long, case_key string, scraped_at timestamp, disposition string")
    got = {r.case_key: r.disposition for r in ops.latest_cases(df).collect()}
    assert got == {"k": "new", "j": "tie large"}


def test_money_parsing(spark):
    from docketlake.functions.values import parse_money

    texts = ["$1,250.50", "250.00", "$ 1,250", "n/a", "", "NaN", "57d", None, "0", " 12 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    assert got == [1250.5, 250.0, 1250.0, None, None, None, None, None, 0.0, 12.0]


def test_ordered_arrays_keep_nulls_and_drop_exact_copies(spark):
    rows = [
        ("c", "defendant", 2, "Bo", "person", 0.9),
        ("c", "defendant", None, "Al", None, None),
        ("c", "defendant", 1, "Cy", "entity", 0.7),
        ("c", "defendant", 1, "Cy", "entity", 0.7),
        ("c", "defendant", 1, None, "person", 0.8),
    ]
    df = spark.createDataFrame(
        rows,
        "case_key string, party_type string, ordinality_in_party_type int, party_name string, "
        "party_label string, party_label_score double",
    )
    r = ops.ordered_party_arrays(df).collect()[0]
    assert r.party_names == ["Cy", None, "Bo", "Al"]
    assert r.party_labels == ["entity", "person", "person", None]
    assert r.party_label_scores == [0.7, 0.8, 0.9, None]


def test_label_parties_ignores_case_and_punctuation(spark):
    df = spark.createDataFrame([("Oak Apartments, LLC",), ("OAK APARTMENTS LLC.",), ("Mary Cole",), (None,)], "party_name string")
    got = {r.party_name: r.label for r in ops.label_parties(df).collect()}
    assert got == {"Oak Apartments, LLC": "entity", "OAK APARTMENTS LLC.": "entity", "Mary Cole": "person"}
    assert df.where(F.col("party_name").isNull()).count() == 1


def test_defendants_that_differ_only_in_address_stay_apart(spark, sf_dir):
    from docketlake.sources.tables import read_table

    cases, parties, records = (read_table(spark, sf_dir, t) for t in ("court_cases", "case_parties", "case_records"))
    before = ops.default_judgment_fees(cases, parties, records).first()
    twin = parties.where(f"case_key = '{before.case_key}' and party_type = 'defendant'").limit(1)
    more = parties.unionByName(twin.selectExpr(*["'another street' AS party_address" if c == "party_address" else c for c in parties.columns]))
    after = ops.default_judgment_fees(cases, more, records).where(f"case_key = '{before.case_key}'").first()
    assert len(after.defendants) == len(before.defendants) + 1
