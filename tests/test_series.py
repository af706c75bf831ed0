"""Docket series against DuckDB, plus calendar edge cases built by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from docketlake.operators import series as ops
from docketlake.plans import series_jobs
from tests.conftest import assert_same, duck

CASES = [
    ("standardize_docket_sources", ops.STANDARDIZE_DOCKET_SOURCES_SQL),
    ("eviction_case_ids", ops.EVICTION_CASE_IDS_SQL),
    ("eviction_filing_series", ops.EVICTION_FILING_SERIES_SQL),
    ("cumulative_filings", ops.CUMULATIVE_FILINGS_SQL),
    ("rolling_weekly_filings", ops.ROLLING_WEEKLY_FILINGS_SQL),
    ("monthly_eviction_rates", ops.MONTHLY_EVICTION_RATES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_series_matches_sql(spark, sf_dir, name, sql):
    assert_same(getattr(series_jobs, name)(spark, sf_dir), duck(sf_dir), sql)


def test_south_carolina_series_matches_sql(spark, sf_dir):
    assert_same(series_jobs.eviction_filing_series(spark, sf_dir, "SC"), duck(sf_dir), ops.eviction_filing_series_sql("SC"))


SCHEMA = "state string, year int, month int, day int, case_description string, case_information string"


def _de(year, month, day, text):
    return ("DE", year, month, day, text, None)


def test_calendar_edges_and_baseline(spark):
    ev = "[{case_id=JP13-20-001, case_type=61 - JP LANDLORD TENANT}]"
    rows = [
        _de(2019, 12, 31, ev),  # 12-31 is not on the calendar
        _de(2020, 2, 29, ev),
        _de(2018, 3, 1, ev), _de(2018, 3, 1, ev),
        _de(2020, 3, 1, "[{case_id=JP10-20-002, case_type=61 - JP LANDLORD TENANT}]"),  # other court
        _de(2021, 3, 1, ev), _de(2021, 3, 1, ev), _de(2021, 3, 1, ev), _de(2021, 3, 1, ev),
        _de(2021, 3, 1, ev), _de(2021, 3, 1, ev), _de(2021, 3, 1, ev), _de(2021, 3, 1, ev), _de(2021, 3, 1, ev),
    ]
    lines = spark.createDataFrame(rows, SCHEMA)
    got = {(r.series, r.month_day): r.filings for r in ops.eviction_filing_series(lines, "DE").collect()}
    assert len(got) == 5 * 365  # years 2018-2021 plus avg
    assert got[("2020", "02-29")] == 1.0
    assert ("2019", "12-31") not in got
    assert got[("2018", "03-01")] == 2.0 and got[("2019", "03-01")] == 0.0 and got[("2021", "03-01")] == 9.0
    # Baseline over 2018-2020 (the latest year 2021 is left out): (2 + 0 + 0) / 3.
    assert got[("avg", "03-01")] == pytest.approx(2 / 3)
    cut = {(r.series, r.month_day): r.filings
           for r in ops.eviction_filing_series(lines, "DE", cutoff=dt.date(2021, 2, 28)).collect()}
    assert cut[("2021", "03-01")] == 0.0


def test_single_year_has_null_baseline_and_case_id_without_key(spark):
    rows = [_de(2020, 1, 5, "[{docket__JP13-20-8, case_type=61 - JP LANDLORD TENANT}]"),
            _de(2020, 1, 5, "[{case_id=JP13-20-9, case_type=61 - JP LANDLORD TENANT}]")]
    lines = spark.createDataFrame(rows, SCHEMA)
    series = ops.eviction_filing_series(lines, "DE")
    assert series.where("series = 'avg' AND filings IS NOT NULL").count() == 0
    ids = sorted((r.case_id or "") for r in ops.eviction_case_ids(lines, "DE").collect())
    assert ids == ["", "JP13-20-9"]


def test_rolling_and_cumulative(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(d) for d in range(10)]
    rows = [_de(2020, d.month, d.day, "[{case_id=JP9-1, case_type=61 - JP LANDLORD TENANT}]") for d in days]
    lines = spark.createDataFrame(rows, SCHEMA)
    series = ops.eviction_filing_series(lines, "DE").where("series = '2020'")
    week = {r.month_day: r.week_sum for r in ops.rolling_weekly_filings(series, "01-03", "01-09").collect()}
    assert week == {"01-03": 3.0, "01-04": 4.0, "01-05": 5.0, "01-06": 6.0, "01-07": 7.0, "01-08": 7.0, "01-09": 7.0}
    cum = {r.month_day: r.cumulative for r in ops.cumulative_filings(series).collect()}
    assert cum["01-10"] == 10.0 and cum["12-30"] == 10.0


def test_unknown_state_is_rejected(spark):
    with pytest.raises(ValueError):
        ops.profile("XX")


def test_wide_series_has_a_column_per_year(spark, sf_dir):
    wide = series_jobs.filing_series_wide(spark, sf_dir)
    assert wide.count() == 365
    assert wide.columns[0] == "month_day" and wide.columns[-1] == "avg"
