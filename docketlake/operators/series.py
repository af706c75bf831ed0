"""Docket extracts to daily year-over-year eviction filing series.

Two state systems deliver docket lines as ``key=value, `` text. Each state has a profile:
which text column holds the line, what marks an eviction, and which key carries the
case id. The series is long, ``(series, month_day, filings)``: one series per year plus
``avg``, the prior-years baseline. The wide, one-column-per-year form is a pivot at the
edge. Calendars are generated, never collected: each distinct year is exploded into
the fixed month-day calendar of a leap year.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DocketProfile:
    """How one state's docket lines are read."""

    state: str
    text_column: str
    marker: str
    id_key: str
    court_codes: tuple[str, ...] = ()
    court_offset: int = 10  # zero-based offset of the court code in the text


# Delaware: landlord-tenant lines of the two Justice of the Peace courts JP13 and JP9.
DELAWARE = DocketProfile("DE", "case_description", "61 - JP LANDLORD TENANT", "case_id=", ("JP13", "JP9"))
# South Carolina: rule-to-vacate lines.
SOUTH_CAROLINA = DocketProfile("SC", "case_information", "Rule to Vacate", "case_number=")
PROFILES = {p.state: p for p in (DELAWARE, SOUTH_CAROLINA)}

# The fixed calendar: month-days of a leap year from 01-01 to 12-30 (so 02-29 is present
# and 12-31 is not).
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2020, 12, 30)


def profile(state: str) -> DocketProfile:
    try:
        return PROFILES[state]
    except KeyError:
        raise ValueError(f"no docket profile for state {state!r}; known: {sorted(PROFILES)}") from None


def text_after_key(text: Column, key: str, stops: str = ",") -> Column:
    """The text after the first ``key`` up to the next stop character or the end; null
    when the key is absent. Matching is case-sensitive and nothing is trimmed."""
    pos = F.instr(text, key)
    rest = F.substring(text, pos + F.lit(len(key)), F.lit(1 << 30))
    stop_class = "".join("\\" + c if c in "]\\^-" else c for c in stops)
    return F.when(pos > 0, F.regexp_extract(rest, f"^([^{stop_class}]*)", 1))


def is_eviction_line(p: DocketProfile) -> Column:
    text = F.col(p.text_column)
    test = text.contains(p.marker)
    if p.court_codes:
        court = None
        for code in p.court_codes:
            hit = F.substring(text, p.court_offset + 1, len(code)) == F.lit(code)
            court = hit if court is None else (court | hit)
        test = court & test
    return F.coalesce(test, F.lit(False))


def filed_date() -> Column:
    return F.make_date("year", "month", "day")


def month_day(date: Column) -> Column:
    return F.date_format(date, "MM-dd")


def eviction_lines(lines: DataFrame, state: str) -> DataFrame:
    """That state's eviction docket lines, repeated lines kept."""
    p = profile(state)
    return lines.where((F.col("state") == p.state) & is_eviction_line(p))


def eviction_case_ids(lines: DataFrame, state: str = "DE") -> DataFrame:
    """Case id and filing date of each eviction line; the id is null when its key is absent."""
    p = profile(state)
    return eviction_lines(lines, state).select(
        "state", text_after_key(F.col(p.text_column), p.id_key).alias("case_id"), filed_date().alias("filed_date")
    )


def standardize_docket_sources(lines: DataFrame) -> DataFrame:
    """Every docket line of every profiled state in one schema: state, date, case id, type."""
    text = F.coalesce(
        *[F.when(F.col("state") == p.state, F.col(p.text_column)) for p in PROFILES.values()]
    )
    case_id = F.coalesce(
        *[F.when(F.col("state") == p.state, text_after_key(text, p.id_key)) for p in PROFILES.values()]
    )
    return lines.select(
        "state", filed_date().alias("filed_date"), case_id.alias("case_id"),
        text_after_key(text, "case_type=", ",}").alias("case_type"),
    )


def calendar(years: DataFrame, include_dec31: bool = False) -> DataFrame:
    """Each year row exploded into the fixed month-day calendar (optionally with 12-31)."""
    end = dt.date(2020, 12, 31) if include_dec31 else CALENDAR_END
    days = F.sequence(F.lit(CALENDAR_START), F.lit(end), F.expr("INTERVAL 1 DAY"))
    exploded = years.select("*", F.explode(days).alias("_day"))
    return exploded.withColumn("month_day", month_day(F.col("_day"))).drop("_day")


def eviction_filing_series(lines: DataFrame, state: str = "DE", cutoff: dt.date | None = None,
                           include_dec31: bool = False) -> DataFrame:
    """Daily eviction filings per year on the fixed calendar, plus the ``avg`` baseline.

    Years are all years of the state's lines, matching or not; a day without filings is
    0, and lines after ``cutoff`` count 0. ``avg`` is the per-day mean over all years
    but the latest, zeros included, and null when there is only one year.
    ``include_dec31`` adds 12-31 to the calendar, which by default ends on 12-30.
    """
    state_lines = lines.where(F.col("state") == profile(state).state)
    years = state_lines.select("year").distinct()
    ev = eviction_lines(state_lines, state)
    if cutoff is not None:
        ev = ev.where(filed_date() <= F.lit(cutoff))
    counts = ev.groupBy("year", month_day(filed_date()).alias("month_day")).agg(F.count(F.lit(1)).alias("n"))
    grid = calendar(years.withColumn("latest", F.max("year").over(Window.partitionBy())), include_dec31)
    filled = grid.join(counts, ["year", "month_day"], "left").withColumn(
        "filings", F.coalesce(F.col("n"), F.lit(0)).cast("double")
    )
    by_year = filled.select(F.col("year").cast("string").alias("series"), "month_day", "filings")
    baseline = filled.groupBy("month_day").agg(
        F.avg(F.when(F.col("year") < F.col("latest"), F.col("filings"))).alias("filings")
    ).select(F.lit("avg").alias("series"), "month_day", "filings")
    return by_year.unionByName(baseline)


def filing_series_wide(series: DataFrame) -> DataFrame:
    """One row per calendar day, one column per series (each year, then ``avg``)."""
    names = sorted(r[0] for r in series.select("series").distinct().collect())
    ordered = [n for n in names if n != "avg"] + [n for n in names if n == "avg"]
    return series.groupBy("month_day").pivot("series", ordered).agg(F.first("filings")).orderBy("month_day")


def monthly_eviction_rates(series: DataFrame, households: DataFrame, state: str, county: str) -> DataFrame:
    """Monthly filings per 10,000 renter households for each year and the baseline.

    A year's denominator is the county's households of that year; ``avg`` uses the mean
    of the denominators of the years it averages. The rate is null without a denominator.
    """
    monthly = series.groupBy("series", F.substring("month_day", 1, 2).cast("int").alias("month")).agg(
        F.sum("filings").alias("filings")
    )
    dens = (
        households.where((F.col("state") == state) & (F.col("county") == county))
        .groupBy("label").agg(F.first("households").alias("households"))
    )
    year_series = series.where(F.col("series") != "avg").select("series").distinct()
    year_dens = year_series.join(dens, year_series["series"] == dens["label"], "left").select("series", "households")
    latest = F.max(F.col("series").cast("int")).over(Window.partitionBy())
    avg_den = (
        year_dens.withColumn("latest", latest)
        .where(F.col("series").cast("int") < F.col("latest"))
        .agg(F.avg("households").alias("households"))
        .select(F.lit("avg").alias("series"), "households")
    )
    all_dens = year_dens.unionByName(avg_den)
    return monthly.join(all_dens, "series", "left").select(
        "series",
        F.last_day(F.make_date(F.lit(2020), F.col("month"), F.lit(1))).alias("month_end"),
        "filings",
        (F.lit(10000.0) * F.col("filings") / F.col("households")).alias("rate_per_10k"),
    )


def cumulative_filings(series: DataFrame) -> DataFrame:
    """Running total of each series through the calendar, starting at 01-01."""
    w = Window.partitionBy("series").orderBy("month_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select("series", "month_day", F.sum("filings").over(w).alias("cumulative"))


def rolling_weekly_filings(series: DataFrame, start: str = "01-01", end: str = "12-30") -> DataFrame:
    """Seven-day trailing sums per series, for the calendar days from ``start`` to ``end``.

    The window runs over the whole calendar before the range is cut, so the first days
    of a late range still see their six predecessors.
    """
    w = Window.partitionBy("series").orderBy("month_day").rowsBetween(-6, Window.currentRow)
    summed = series.select("series", "month_day", F.sum("filings").over(w).alias("week_sum"))
    return summed.where(F.col("month_day").between(start, end))


def _eviction_sql(state: str) -> str:
    p = profile(state)
    test = f"contains({p.text_column}, '{p.marker}')"
    if p.court_codes:
        courts = " OR ".join(
            f"substr({p.text_column}, {p.court_offset + 1}, {len(c)}) = '{c}'" for c in p.court_codes
        )
        test = f"({courts}) AND {test}"
    return f"coalesce({test}, false)"


def eviction_filing_series_sql(state: str = "DE") -> str:
    """DuckDB statement of ``eviction_filing_series`` without a cutoff."""
    return f"""
WITH s AS (SELECT * FROM docket_lines WHERE state = '{state}'),
years AS (SELECT DISTINCT year FROM s),
ev AS (SELECT year, strftime(make_date(year, month, day), '%m-%d') AS md FROM s WHERE {_eviction_sql(state)}),
cal AS (SELECT strftime(d, '%m-%d') AS md FROM range(DATE '2020-01-01', DATE '2020-12-31', INTERVAL 1 DAY) t(d)),
grid AS (
    SELECT y.year, c.md, coalesce(e.n, 0)::DOUBLE AS filings
    FROM years y CROSS JOIN cal c
    LEFT JOIN (SELECT year, md, count(*) AS n FROM ev GROUP BY ALL) e ON e.year = y.year AND e.md = c.md)
SELECT CAST(year AS VARCHAR) AS series, md AS month_day, filings FROM grid
UNION ALL
SELECT 'avg', md, avg(filings) FILTER (WHERE year < (SELECT max(year) FROM years)) FROM grid GROUP BY md
"""


EVICTION_FILING_SERIES_SQL = eviction_filing_series_sql("DE")

EVICTION_CASE_IDS_SQL = f"""
SELECT state,
       CASE WHEN position('case_id=' IN case_description) > 0 THEN
            regexp_extract(substr(case_description, position('case_id=' IN case_description) + 8), '^([^,]*)', 1)
       END AS case_id,
       make_date(year, month, day) AS filed_date
FROM docket_lines WHERE state = 'DE' AND {_eviction_sql('DE')}
"""


def _after_sql(text: str, key: str, stops: str) -> str:
    return (f"CASE WHEN position('{key}' IN {text}) > 0 THEN "
            f"regexp_extract(substr({text}, position('{key}' IN {text}) + {len(key)}), '^([^{stops}]*)', 1) END")


STANDARDIZE_DOCKET_SOURCES_SQL = f"""
WITH t AS (
    SELECT *, CASE WHEN state = 'DE' THEN case_description WHEN state = 'SC' THEN case_information END AS text
    FROM docket_lines)
SELECT state, make_date(year, month, day) AS filed_date,
       CASE WHEN state = 'DE' THEN {_after_sql('text', 'case_id=', ',')}
            WHEN state = 'SC' THEN {_after_sql('text', 'case_number=', ',')} END AS case_id,
       {_after_sql('text', 'case_type=', ',}')} AS case_type
FROM t
"""

CUMULATIVE_FILINGS_SQL = f"""
SELECT series, month_day,
       sum(filings) OVER (PARTITION BY series ORDER BY month_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative
FROM ({EVICTION_FILING_SERIES_SQL})
"""

ROLLING_WEEKLY_FILINGS_SQL = f"""
SELECT series, month_day,
       sum(filings) OVER (PARTITION BY series ORDER BY month_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS week_sum
FROM ({EVICTION_FILING_SERIES_SQL})
"""

MONTHLY_EVICTION_RATES_SQL = f"""
WITH s AS ({EVICTION_FILING_SERIES_SQL}),
m AS (SELECT series, CAST(substr(month_day, 1, 2) AS INTEGER) AS month, sum(filings) AS filings FROM s GROUP BY ALL),
h AS (SELECT DISTINCT label, households FROM renter_households WHERE state = 'DE' AND county = 'Kettering Fork County'),
ys AS (SELECT DISTINCT series FROM s WHERE series <> 'avg'),
yd AS (SELECT ys.series, h.households FROM ys LEFT JOIN h ON h.label = ys.series),
d AS (SELECT * FROM yd
      UNION ALL
      SELECT 'avg', avg(households) FROM yd WHERE CAST(series AS INTEGER) < (SELECT max(CAST(series AS INTEGER)) FROM yd))
SELECT m.series, last_day(make_date(2020, m.month, 1)) AS month_end, m.filings,
       10000.0 * m.filings / d.households AS rate_per_10k
FROM m LEFT JOIN d USING (series)
"""
