"""Representation and duration reports against their DuckDB statements, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docketlake.operators import reports as ops
from docketlake.plans import report_jobs
from tests.conftest import assert_same, duck

CASES = [
    ("eviction_case_measures", ops.EVICTION_CASE_MEASURES_SQL),
    ("representation_headline", ops.REPRESENTATION_HEADLINE_SQL),
    ("representation_share", ops.REPRESENTATION_SHARE_SQL),
    ("yearly_representation", ops.YEARLY_REPRESENTATION_SQL),
    ("representation_rates_long", ops.REPRESENTATION_RATES_LONG_SQL),
    ("representation_summary_wide", ops.REPRESENTATION_SUMMARY_WIDE_SQL),
    ("duration_by_representation", ops.DURATION_BY_REPRESENTATION_SQL),
    ("writ_time_by_representation", ops.WRIT_TIME_BY_REPRESENTATION_SQL),
    ("writ_time_by_year", ops.WRIT_TIME_BY_YEAR_SQL),
    ("writ_time_by_year_and_representation", ops.WRIT_TIME_BY_YEAR_AND_REPRESENTATION_SQL),
    ("yearly_writ_quartiles", ops.YEARLY_WRIT_QUARTILES_SQL),
    ("outcome_share", ops.OUTCOME_SHARE_SQL),
    ("judgment_category_order", ops.JUDGMENT_CATEGORY_ORDER_SQL),
    ("all_county_representation", ops.ALL_COUNTY_REPRESENTATION_SQL),
    ("county_filing_trends", ops.COUNTY_FILING_TRENDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, name, sql):
    assert_same(getattr(report_jobs, name)(spark, sf_dir), duck(sf_dir), sql)


def test_approx_quartiles_within_rank_tolerance(spark, sf_dir):
    got = report_jobs.approx_writ_quartiles_all_counties(spark, sf_dir)
    con = duck(sf_dir)
    exact = {
        (r[0], r[1], r[2]): sorted(r[3])
        for r in con.sql(
            f"SELECT state, county, year_disposed, list(days_disposition_to_writ) FROM ({ops.EVICTION_CASES_SQL}) "
            "WHERE date_disposed IS NOT NULL AND days_disposition_to_writ >= 0 GROUP BY ALL"
        ).fetchall()
    }
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[(r.state, r.county, r.year_disposed)]
        n = len(values)
        assert r.n == n
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert q in values
            target = -(-p * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_quartiles_interpolate_like_type_7(spark):
    df = spark.createDataFrame([(2020, v) for v in (1, 2, 4, 10)], "year_disposed int, days_disposition_to_writ int")
    r = ops.yearly_writ_quartiles(df).collect()[0]
    assert (r.p0, r.p25, r.p50, r.p75, r.p100) == (1.0, 1.75, 3.0, 5.5, 10.0)


def test_writ_time_adds_missing_defendant_row_and_total(spark):
    rows = [("Both parties represented", 2020, 4), (None, 2020, 6), ("Neither party represented", 2021, 10)]
    df = spark.createDataFrame(rows, "representation string, year_disposed int, days_disposition_to_writ int")
    got = {r.representation: (r.writs, r.median_days) for r in ops.writ_time_by_representation(df).collect()}
    assert got == {
        "Both parties represented": (1, 4.0),
        None: (1, 6.0),
        "Neither party represented": (1, 10.0),
        "Defendant represented": (0, None),
        "Total": (3, 6.0),
    }


def test_yearly_representation_missing_flag_nulls_year_and_total(spark):
    rows = [(2020, True, False), (2020, None, True), (2021, False, False)]
    df = spark.createDataFrame(rows, "year_disposed int, any_plaintiff_represented boolean, any_defendant_represented boolean")
    got = {r.year_disposed: (r.dispositions, r.landlords_represented, r.tenants_represented)
           for r in ops.yearly_representation(df).collect()}
    assert got == {"2020": (2, None, 1), "2021": (1, 0, 0), "Total": (3, None, 1)}


def test_representation_class_and_recode(spark):
    from docketlake.functions.cases import recode_judgment, representation_class
    from docketlake.functions.values import sum_present

    rows = [(True, True, None, 1.0, 2.0), (False, False, "not found/unserved", 1.0, None),
            (True, False, "transfer/change of venue", None, None), (None, True, "plaintiff", None, 3.0)]
    df = spark.createDataFrame(rows, "p boolean, d boolean, j string, a double, b double")
    got = df.select(representation_class("p", "d"), recode_judgment("j"), sum_present("a", "b")).collect()
    assert [tuple(r) for r in got] == [
        ("Both parties represented", "appealed", 3.0),
        ("Neither party represented", "unserved", 1.0),
        ("Plaintiff represented", "transfer", None),
        (None, "plaintiff", 3.0),
    ]
    assert df.where(F.col("p").isNull()).count() == 1


def test_county_caseload_totals_matches_sql(spark, sf_dir):
    from docketlake.operators.official import COUNTY_CASELOAD_TOTALS_SQL

    assert_same(report_jobs.county_caseload_totals(spark, sf_dir), duck(sf_dir), COUNTY_CASELOAD_TOTALS_SQL)


def test_caseload_grid_counts_only_plain_numbers(spark):
    from docketlake.operators.official import county_caseload_totals

    rows = [("A", "p1", "10"), ("A", "p1", " 57"), ("A", "p1", "1,234"), ("A", "p1", "N/A"), ("A", "p1", "12.0"),
            ("A", "p1", None), ("B", "p2", ""), ("A", "p1", "10")]
    df = spark.createDataFrame(rows, "county string, date_range string, added string")
    got = {(r.county, r.timeframe): r.civil_cases for r in county_caseload_totals(df).collect()}
    assert got == {("A", "p1"): 89.0, ("A", "p2"): 0.0, ("B", "p1"): 0.0, ("B", "p2"): 0.0}
    listed = county_caseload_totals(df, ["A", "Z"]).collect()
    assert {(r.county, r.timeframe) for r in listed} == {("A", "p1"), ("A", "p2"), ("Z", "p1"), ("Z", "p2")}


def test_representation_memo_writes_every_section(spark, sf_dir):
    got = {r.section: r.rows for r in report_jobs.representation_memo(spark, sf_dir).collect()}
    assert set(got) == set(report_jobs.MEMO_SECTIONS)
    assert got["representation_headline"] == 1
    assert got["representation_summary_wide"] == 2


def test_an_empty_cohort_has_a_total(spark, sf_dir):
    from docketlake.plans import report_jobs

    for job in (report_jobs.yearly_representation, report_jobs.writ_time_by_year, report_jobs.writ_time_by_representation):
        rows = [tuple(r)[:2] for r in job(spark, sf_dir, county="Nowhere County").collect()]
        assert ("Total", 0) in rows
