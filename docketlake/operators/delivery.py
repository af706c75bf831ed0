"""Incremental delivery: export case rows whose delivery key was never sent before.

The delivery history is an append-only table of ``(sent_on, file_name, surrogate_key)``.
Removing sent rows is a left anti join on the key, which Spark runs as a shuffled hash
or sort-merge anti join, or a broadcast one when adaptive execution measures the key side
as small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.operators.cases import LATEST_CASES_SQL, latest_cases, latest_per_key
from docketlake.operators.ordering import global_rank, rank_within

DELIVERY_COLUMNS = (
    "surrogate_key", "case_key", "state", "county", "case_number", "date_filed", "date_disposed",
    "disposition", "judgment",
)
WEEKLY_COLUMNS = ("case_key", "surrogate_key", "case_number", "date_filed", "date_disposed", "disposition")
DELIVERY_ORDER = ("date_filed", "case_number", "surrogate_key")


def delivered_keys(history: DataFrame, key: str = "surrogate_key") -> DataFrame:
    """Distinct non-null keys of the history with their first delivery date and file count."""
    return (
        history.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("sent_on").alias("first_sent_on"), F.countDistinct("file_name").alias("files"))
    )


DELIVERED_KEYS_SQL = """
SELECT surrogate_key, min(sent_on) AS first_sent_on, count(DISTINCT file_name) AS files
FROM sent_keys WHERE surrogate_key IS NOT NULL GROUP BY surrogate_key
"""


def remove_delivered(rows: DataFrame, history: DataFrame, key: str = "surrogate_key") -> DataFrame:
    """Rows whose key equals no non-null key of the history; repeats in the history and
    null history keys change nothing."""
    sent = history.where(F.col(key).isNotNull()).select(key)
    return rows.join(sent, key, "left_anti").select(rows.columns)


REMOVE_DELIVERED_SQL = """
SELECT scrape_id, surrogate_key, case_key, date_filed, case_number FROM court_cases c
WHERE NOT EXISTS (SELECT 1 FROM sent_keys s WHERE s.surrogate_key = c.surrogate_key)
"""


def pending_delivery(cases: DataFrame, history: DataFrame) -> DataFrame:
    """Latest row of every case never delivered, numbered in recipient order.

    ``rank`` is the 1-based position by date filed, case number, then key.
    """
    current = latest_cases(cases, DELIVERY_COLUMNS).select(*DELIVERY_COLUMNS)
    pending = remove_delivered(current, history)
    ranked = global_rank(pending, list(DELIVERY_ORDER), "rank")
    return ranked.select("rank", *DELIVERY_COLUMNS)


INCREMENTAL_DELIVERY_SQL = f"""
WITH latest AS ({LATEST_CASES_SQL}),
pending AS (
    SELECT * FROM latest l
    WHERE NOT EXISTS (SELECT 1 FROM sent_keys s WHERE s.surrogate_key = l.surrogate_key))
SELECT row_number() OVER (ORDER BY date_filed, case_number, surrogate_key) AS rank,
       surrogate_key, case_key, state, county, case_number, date_filed, date_disposed, disposition, judgment
FROM pending
"""


def known_until(run_date: dt.date) -> dt.date:
    """The first day a run does not know: a run sees scrapes up to the end of the Thursday before it."""
    return run_date - dt.timedelta(days=(run_date.weekday() - 3) % 7 or 7) + dt.timedelta(days=1)


def delivery_corrections(cases: DataFrame, history: DataFrame) -> DataFrame:
    """Delivered cases whose outcome has changed since: the one that the last delivery had
    beside the current one.

    A delivery has the scrapes up to the end of the Thursday before it. Both rows of a case
    come from one aggregate over its scrapes.
    """
    outcome = ["date_disposed", "disposition", "judgment"]
    sent = history.where("surrogate_key is not null").groupBy("surrogate_key").agg(F.max("sent_on").alias("sent_on"))
    since_thursday = (F.weekday("sent_on") + 3) % 7  # days back to the Friday whose scrapes come too late
    row = F.struct("case_key", "state", "county", "case_number", *outcome)
    order = F.struct("scraped_at", "scrape_id")
    known = F.when(F.col("scraped_at") < F.date_sub("sent_on", since_thursday).cast("timestamp"), order)
    both = cases.join(sent, "surrogate_key").groupBy("surrogate_key", "sent_on").agg(
        F.max_by(row, order).alias("now"), F.max_by(F.when(known.isNotNull(), row), known).alias("sent"))
    changed = ~F.struct(*[F.col(f"now.{c}") for c in outcome]).eqNullSafe(F.struct(*[F.col(f"sent.{c}") for c in outcome]))
    return both.where(F.col("sent").isNotNull() & changed).select(
        "surrogate_key", "sent_on", "now.case_key", "now.state", "now.county", "now.case_number",
        *[F.col(f"sent.{c}").alias(f"sent_{c}") for c in outcome], *[f"now.{c}" for c in outcome])


DELIVERY_CORRECTIONS_SQL = """
WITH s AS (SELECT surrogate_key, max(sent_on) AS sent_on FROM sent_keys WHERE surrogate_key IS NOT NULL GROUP BY 1),
c AS (SELECT c.*, s.sent_on, scraped_at < sent_on - ((isodow(sent_on) + 2) % 7)::INT AS known
      FROM court_cases c JOIN s USING (surrogate_key)),
n AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY surrogate_key ORDER BY scraped_at DESC, scrape_id DESC) = 1),
o AS (SELECT * FROM c WHERE known
      QUALIFY row_number() OVER (PARTITION BY surrogate_key ORDER BY scraped_at DESC, scrape_id DESC) = 1)
SELECT surrogate_key, n.sent_on, n.case_key, n.state, n.county, n.case_number,
       o.date_disposed AS sent_date_disposed, o.disposition AS sent_disposition, o.judgment AS sent_judgment,
       n.date_disposed, n.disposition, n.judgment
FROM n JOIN o USING (surrogate_key)
WHERE n.date_disposed IS DISTINCT FROM o.date_disposed OR n.disposition IS DISTINCT FROM o.disposition
   OR n.judgment IS DISTINCT FROM o.judgment
"""


def weekly_deliveries(cases: DataFrame, history: DataFrame, run_dates: Sequence[dt.date],
                      request: Column | None = None) -> DataFrame:
    """What each run of ``run_dates`` delivers, for all runs in one pass.

    ``request`` names the request table a case row belongs to (null: none); by default every
    state has one, with its evictions. A run knows each case as its latest scrape so far and
    delivers the requested ones whose key neither ``history`` nor an earlier run has. Scrapes
    are therefore grouped by the first run that knows them; a case can only be delivered by
    the first of these runs whose latest scrape is requested, and a key only by its first run.
    ``rank`` counts from 1 within run and request, in recipient order.
    """
    if request is None:
        request = F.when(F.col("clean_case_type") == "eviction", F.col("state"))
    runs = F.array(*[F.struct(F.lit(known_until(d)).alias("until"), F.lit(d).alias("run_date")) for d in sorted(run_dates)])
    seen = cases.select(
        F.try_element_at(F.filter(runs, lambda r: F.col("scraped_at") < r["until"].cast("timestamp")), F.lit(1))["run_date"]
        .alias("run_date") if run_dates else F.lit(None).cast("date").alias("run_date"),
        request.alias("request"), "scraped_at", "scrape_id", *WEEKLY_COLUMNS,
    ).where("run_date is not null")
    known = latest_per_key(seen, ["case_key", "run_date"], ["scraped_at", "scrape_id"]).where("request is not null")
    row = F.struct(*known.columns)
    first = known.groupBy("case_key").agg(F.min_by(row, "run_date").alias("row")).select("row.*")
    earliest = first.groupBy("surrogate_key").agg(F.min("run_date").alias("run_date"))
    due = remove_delivered(first.join(earliest, ["surrogate_key", "run_date"]), history)
    ranked = rank_within(due, ["run_date", "request"], [*DELIVERY_ORDER, "case_key"])
    return ranked.select("run_date", "request", "rank", *WEEKLY_COLUMNS)


def recipient_headers(columns, key: str = "surrogate_key", key_title: str = "Surrogate Key") -> dict[str, str]:
    """Column titles of the delivered file: the key gets its own title, others are title-cased."""
    return {c: key_title if c == key else c.replace("_", " ").title() for c in columns}
