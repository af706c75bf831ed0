"""Weekly deliveries, resolved party links, display tables and raw-file ingest, each against a
plain model of what it does."""

from __future__ import annotations

import csv
import datetime as dt
import difflib
import io
import os

import pytest
from pyspark.sql import functions as F
from docketlake.plans import delivery_jobs, party_jobs, report_jobs
from docketlake.sources.landing import parse_csv
from docketlake.sources.tables import read_table


def _delivered(cases, sent, dates):
    """The runs one after another, as a person would do them."""
    sent, out = set(sent), {}
    for day in dates:
        friday = dt.datetime.combine(day - dt.timedelta(days=3), dt.time())
        latest = {}
        for c in cases:
            if c.scraped_at < friday:
                old = latest.get(c.case_key)
                if old is None or (c.scraped_at, c.scrape_id) > (old.scraped_at, old.scrape_id):
                    latest[c.case_key] = c
        due = [c for c in latest.values() if c.clean_case_type == "eviction" and c.surrogate_key not in sent]
        for state in {c.state for c in due}:
            mine = sorted((c for c in due if c.state == state), key=lambda c: (c.date_filed, c.case_number, c.surrogate_key, c.case_key))
            out |= {(day, c.case_key): (state, rank, c.disposition) for rank, c in enumerate(mine, 1)}
        sent |= {c.surrogate_key for c in due}
    return out


def _as_dict(rows):
    return {(r.run_date, r.case_key): (r.request, r["rank"], r.disposition) for r in rows.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_deliveries_equal_runs_one_by_one(spark, tmp_path, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cases, sent = read_table(spark, data_dir, "court_cases"), read_table(spark, data_dir, "sent_keys")
    dates = [dt.date(2017, 1, 2), *delivery_jobs.WEEKLY_RUNS[::6]]
    want = _delivered(cases.collect(), [r.surrogate_key for r in sent.collect()], dates)
    history = delivery_jobs.seed_history(spark, sent, str(tmp_path / "history"))
    out = str(tmp_path / "out")
    assert _as_dict(delivery_jobs.deliver_weeks(spark, cases, history, out, dates[:3])) == {k: v for k, v in want.items() if k[0] in dates[:3]}
    # The history lasts: a later call goes on from it, and a repeated run delivers the same.
    for _ in range(2):
        assert _as_dict(delivery_jobs.deliver_weeks(spark, cases, history, out, dates[3:])) == {k: v for k, v in want.items() if k[0] in dates[3:]}
    recorded = spark.read.parquet(history).where("run <> 'initial'")
    assert recorded.where("surrogate_key is not null").count() == len(want)
    assert {r.run for r in recorded.select("run").distinct().collect()} == {d.isoformat() for d in dates}
    assert "Surrogate Key" in spark.read.option("header", "true").csv(out).columns
    # A repeated run that has nothing to deliver clears its entry and its files.
    files = spark.read.option("header", "true").csv(out).where(F.col("run_date") == F.lit(dates[0]))
    assert files.count() == sum(day == dates[0] for day, _ in want)
    delivery_jobs.deliver_weeks(spark, cases.where("false"), history, out, dates[:1])
    assert spark.read.parquet(history).where(f"run = '{dates[0]}' and surrogate_key is not null").count() == 0
    assert spark.read.option("header", "true").csv(out).where(F.col("run_date") == F.lit(dates[0])).count() == 0


def test_party_links_equal_a_greedy_walk(spark, tmp_path):
    tallies = [(4, "Harbor Homes LLC"), (7, "Harbour Homes LLC"), (9, "Ana Diaz")]
    named = ["HARBOR HOMES, LLC", "Harbor Home LLC", "Anna Diaz", "Zed Zulu", "Zed Zulo", "Harbor Homes LLC"]
    spark.createDataFrame([(o, n, "plaintiff", None, "eviction", 2020, 1) for o, n in tallies],
                          "ord long, party_name string, party_type string, party_address string, case_type string, year int, party_count long"
                          ).write.parquet(str(tmp_path / "party_tallies.parquet"))
    spark.createDataFrame([(f"c{i % 4}", "plaintiff", n) for i, n in enumerate(named + named[:1])],
                          "case_key string, party_type string, party_name string").write.parquet(str(tmp_path / "case_parties.parquet"))
    keys = ["harbor homes llc", "harbour homes llc", "ana diaz", "anna diaz", "harbor home llc", "zed zulo", "zed zulu"]
    where = {k: sum(ord(c) - 31 for c in k) for k in keys}
    leader = {}
    for i, a in enumerate(keys):
        if a not in leader:
            leader[a] = a
            for b in keys[i + 1:]:
                close = 0.8 * where[a] <= where[b] <= 1.2 * where[a]
                if b not in leader and close and difflib.SequenceMatcher(None, a, b, autojunk=False).ratio() >= 0.8:
                    leader[b] = a
    ords = {"harbor homes llc": 4, "harbour homes llc": 7, "ana diaz": 9}
    got = party_jobs.resolved_party_case_links(spark, str(tmp_path)).collect()
    assert len(got) == len({(f"c{i % 4}", n) for i, n in enumerate(named + named[:1])})
    assert all((r.resolved_party, r.leader_ord) == (leader[r.name_key], ords.get(leader[r.name_key])) for r in got)


def test_display_tables_read_as_text(spark, sf_dir):
    got = report_jobs.memo_display_tables(spark, sf_dir).collect()
    share = {r.representation: r for r in report_jobs.representation_share(spark, sf_dir).collect()}
    for row in (r for r in got if r.table_no == 1):
        source = share[row.row_label]
        assert row.position == source["rank"]
        assert row.value == (str(source.cases) if row.measure == "cases" else f"{round(source.pct, 1):g}%")
    last = {t: max((r.position, r.row_label or "") for r in got if r.table_no == t)[1] for t in (4, 5, 6)}
    assert set(last.values()) == {"Total"}


def test_parse_csv_agrees_with_the_standard_reader():
    text = 'a,"b, ""c""\nd",e\r\n\n\\,  x ,\r\n"",1\n"q"'
    assert list(parse_csv(text)) == [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    assert list(parse_csv("")) == [] and list(parse_csv("a,")) == [["a", ""]] and list(parse_csv('"open,x\n')) == [['"open', "x"]]
