"""Status histories, eviction debts and coverage of official counts."""

from __future__ import annotations

import datetime as dt

import pytest

from docketlake.operators import cases, official
from docketlake.plans import case_jobs, report_jobs
from tests.conftest import assert_same, duck

JOBS = [
    (case_jobs.case_status_history, cases.CASE_STATUS_HISTORY_SQL),
    (case_jobs.eviction_debt_summary, cases.EVICTION_DEBT_SUMMARY_SQL),
    (report_jobs.official_count_coverage, official.OFFICIAL_COUNT_COVERAGE_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def test_a_returning_status_is_a_new_run(spark):
    day = lambda n: dt.datetime(2023, 1, n)
    rows = [(5, "a", day(4), None), (1, "a", day(1), None), (2, "a", day(1), None), (3, "a", day(2), "settled"), (4, "b", day(3), "judgment")]
    scrapes = spark.createDataFrame(
        [(i, k, t, None, d, None) for i, k, t, d in rows],
        "scrape_id bigint, case_key string, scraped_at timestamp, date_disposed date, disposition string, judgment string",
    )
    got = {(r.case_key, r.version): (r.disposition, r.valid_from, r.valid_to, r.scrapes) for r in cases.case_status_history(scrapes).collect()}
    assert got == {
        ("a", 1): (None, day(1), day(2), 2), ("a", 2): ("settled", day(2), day(4), 1), ("a", 3): (None, day(4), None, 1),
        ("b", 1): ("judgment", day(3), None, 1),
    }


def test_debts_add_readable_amounts_of_the_latest_record(spark):
    case = lambda key: (1, key, dt.datetime(2023, 1, 1), "TX", "X", "eviction", "plaintiff", dt.date(2022, 5, 1))
    scrapes = spark.createDataFrame(
        [case("a"), case("b"), case("firm"), case("nobody")],
        "scrape_id bigint, case_key string, scraped_at timestamp, state string, county string, clean_case_type string, "
        "judgment string, date_disposed date",
    )
    parties = spark.createDataFrame(
        [("a", "defendant", "person", 1.0), ("b", "defendant", None, None), ("firm", "defendant", "entity", 1.0)],
        "case_key string, party_type string, party_label string, party_label_score double",
    )
    late, early = dt.datetime(2023, 2, 1), dt.datetime(2023, 1, 1)
    records = spark.createDataFrame(
        [("a", late, ("n/a", "$1,000.50", "")), ("a", late, ("10", None, "57d")), ("a", early, ("1", "99999", "1")), ("b", late, None)],
        "case_key string, scraped_at timestamp, judgment_information struct<attorney_fees: string, judgment_amount: string, court_costs: string>",
    )
    got = [tuple(r) for r in cases.eviction_debt_summary(scrapes, parties, records).collect()]
    assert got == [("TX", "X", 2022, 2, 1, 1000.5, 1000.5, 1000.5)]


def test_periods_that_are_no_dates_have_no_scraped_count(spark):
    reports = spark.createDataFrame(
        [("X", "9/1/2020 - 8/31/2021", "4"), ("X", "whole year", "4"), ("Y", "9/1/2020 - 8/31/2021", "0")],
        "county string, date_range string, added string",
    )
    filed = [("a", dt.date(2020, 9, 1)), ("b", dt.date(2021, 8, 31)), ("c", dt.date(2021, 9, 1))]
    scrapes = spark.createDataFrame(
        [(1, k, dt.datetime(2023, 1, 1), "TX", "X", d) for k, d in filed],
        "scrape_id bigint, case_key string, scraped_at timestamp, state string, county string, date_filed date",
    )
    got = {(r.county, r.timeframe[:5]): (r.scraped_cases, r.coverage) for r in official.official_count_coverage(reports, scrapes).collect()}
    assert got == {("X", "9/1/2"): (2, 0.5), ("X", "whole"): (None, None), ("Y", "9/1/2"): (0, None), ("Y", "whole"): (None, None)}
