"""Outreach lists, repeat filings, hearings, corrections and request tables against SQL or
plain models."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import string

import pytest

from docketlake.functions.names import ABBREVIATIONS, STOPWORDS
from docketlake.operators import delivery as delivery_ops
from docketlake.operators import evictions as ops
from docketlake.plans import case_jobs, delivery_jobs
from docketlake.sources.sinks import save_table
from docketlake.sources.tables import read_table
from tests.conftest import assert_same, duck


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_hearings_and_corrections_match_sql(spark, data_dir):
    assert_same(case_jobs.eviction_hearing_summary(spark, data_dir), duck(data_dir), ops.HEARING_SUMMARY_SQL)
    assert_same(delivery_jobs.delivery_corrections(spark, data_dir), duck(data_dir), delivery_ops.DELIVERY_CORRECTIONS_SQL)


def _key(name):
    text = re.sub(r"\s+", " ", "".join(c for c in name or "" if c == "|" or c not in string.punctuation + string.digits)).lower()
    return " ".join(sorted(ABBREVIATIONS.get(w, w) for w in text.split(" ") if w and w not in STOPWORDS))


def _latest(spark, data_dir):
    latest = {}
    for c in read_table(spark, data_dir, "court_cases").collect():
        if c.case_key not in latest or (c.scraped_at, c.scrape_id) > (latest[c.case_key].scraped_at, latest[c.case_key].scrape_id):
            latest[c.case_key] = c
    return latest


def test_repeat_filings_equal_a_plain_model(spark, data_dir):
    people, meetings = {}, {}
    for p in read_table(spark, data_dir, "case_parties").collect():
        people.setdefault((p.case_key, p.party_type), set()).add(_key(p.party_name))
    for c in _latest(spark, data_dir).values():
        if c.clean_case_type == "eviction":
            for a in people.get((c.case_key, "plaintiff"), set()) - {""}:
                for b in people.get((c.case_key, "defendant"), set()) - {""}:
                    meetings.setdefault((c.state, c.county, a, b), []).append(c)
    want = set()
    for pair, cases in meetings.items():
        if len(cases) > 1:
            days = sorted(c.date_filed for c in cases)
            gap = min((b - a).days for a, b in zip(days, days[1:]))
            want.add((*pair, len(cases), days[0], days[-1], gap, sum(c.judgment == "plaintiff" for c in cases)))
    got = [tuple(r) for r in case_jobs.repeat_eviction_filings(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_filings_of_one_day_have_no_gap(spark):
    day = dt.date(2020, 1, 1)
    cases = spark.createDataFrame(
        [(i, f"c{i}", dt.datetime(2021, 1, 1), "VA", "X", "eviction", day + dt.timedelta(days=d), j) for i, d, j in
         [(1, 0, "plaintiff"), (2, 9, None), (3, 9, "plaintiff"), (4, 30, "defendant")]],
        "scrape_id long, case_key string, scraped_at timestamp, state string, county string, clean_case_type string, date_filed date, judgment string")
    parties = spark.createDataFrame([(f"c{i}", t, n) for i in range(1, 5) for t, n in (("plaintiff", "Oak Homes, LLC"), ("defendant", ["Ana Diaz", "DIAZ ana"][i % 2]))],
                                    "case_key string, party_type string, party_name string")
    got = ops.repeat_filings(cases, parties).collect()
    assert [tuple(r) for r in got] == [("VA", "X", "hms oak", "ana diaz", 4, day, day + dt.timedelta(days=30), 0, 2)]


def test_outreach_lists_equal_a_plain_model(spark, data_dir):
    first = {}
    for c in read_table(spark, data_dir, "court_cases").where("clean_case_type = 'eviction' and judgment = 'plaintiff'").collect():
        if c.case_key not in first or (c.scraped_at, c.scrape_id) < (first[c.case_key].scraped_at, first[c.case_key].scrape_id):
            first[c.case_key] = c
    want = set()
    for p in read_table(spark, data_dir, "case_parties").where("party_type = 'defendant'").collect():
        if p.case_key in first and p.party_label != "entity":
            c, monday = first[p.case_key], dt.date(2000, 1, 3)
            late = (c.scraped_at.date() - monday).days
            monday += dt.timedelta(weeks=late // 7)
            while c.scraped_at >= dt.datetime.combine(monday - dt.timedelta(days=3), dt.time()):
                monday += dt.timedelta(weeks=1)
            want.add((monday, c.state, c.county, p.case_key, p.party_name, p.party_address))
    got = delivery_jobs.outreach_lists(spark, data_dir)
    rows = got.collect()
    assert {tuple(r)[:6] for r in rows} == want and len(rows) == len(want)
    assert all((r.party_address is None) == (r.street is None) == (r.zip is None) for r in rows)


def test_request_tables_are_staged_then_released(spark, tmp_path):
    rows = [(f"k{i}", f"s{i}", f"n{9 - i}", dt.date(2020, 1, 1), i) for i in range(5)]
    cases = spark.createDataFrame(rows, "case_key string, surrogate_key string, case_number string, date_filed date, extra_note int")
    save_table(spark, cases, "ask_one", str(tmp_path / "one"))
    save_table(spark, cases.where("extra_note < 2").drop("extra_note"), "ask_two", str(tmp_path / "two"))
    save_table(spark, cases, "asks", str(tmp_path / "other"))
    sent = spark.createDataFrame([(dt.date(2020, 1, 6), "old", "s0"), (None, "old", None)], "sent_on date, file_name string, surrogate_key string")
    history = delivery_jobs.seed_history(spark, sent, str(tmp_path / "history"))
    staged = delivery_jobs.stage_request_tables(spark, spark.read.parquet(history), str(tmp_path / "staging"), "ask_")
    got = sorted((r.request_table, r["rank"], r.surrogate_key) for r in staged.collect())
    assert got == [("ask_one", 1, "s4"), ("ask_one", 2, "s3"), ("ask_one", 3, "s2"), ("ask_one", 4, "s1"), ("ask_two", 1, "s1")]
    with open(tmp_path / "staging" / "ask_one" / "rows.csv", newline="") as fh:
        assert list(csv.reader(fh))[:2] == [["Rank", "Case Key", "Surrogate Key", "Case Number", "Date Filed", "Extra Note"], ["1", "k4", "s4", "n5", "2020-01-01", "4"]]
    # Staging alone counts nothing as sent; a release does, once.
    assert spark.read.parquet(history).count() == 2
    for _ in range(2):
        delivery_jobs.release_deliveries(staged, history, dt.date(2020, 1, 13))
    assert spark.read.parquet(history).count() == 7
    left = delivery_jobs.stage_request_tables(spark, spark.read.parquet(history), str(tmp_path / "staging"), "ask_", ["two"])
    assert left.count() == 0
    for name in ("ask_one", "ask_two", "asks"):
        spark.sql(f"DROP TABLE {name}")
