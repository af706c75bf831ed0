"""Official court activity reports: cases added per county and reporting period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.values import coerce_count
from docketlake.operators.cases import LATEST_CASES_SQL, latest_cases


def county_caseload_totals(reports: DataFrame, counties: Sequence[str] | None = None) -> DataFrame:
    """Sum of cases added per county and period on a full county-by-period grid, 0 where empty.

    Periods are every distinct period of the whole table, so a county with no report in a
    period still gets a row. ``added`` counts only when it is a plain number; other text
    counts 0. The sums are a partial aggregate; the grid is the distinct counties, each
    given the array of distinct periods (one small row) and exploded, then left-joined
    to the sums on both keys.
    """
    sums = reports.groupBy("county", F.col("date_range").alias("timeframe")).agg(
        F.sum(coerce_count("added")).alias("civil_cases")
    )
    if counties is None:
        county_rows = reports.select("county").distinct()
    else:
        county_rows = reports.sparkSession.createDataFrame([(c,) for c in counties], "county string")
    periods = reports.agg(F.array_sort(F.collect_set("date_range")).alias("periods"))
    grid = county_rows.crossJoin(periods).select("county", F.explode("periods").alias("timeframe"))
    return grid.join(sums, ["county", "timeframe"], "left").select(
        "county", "timeframe", F.coalesce("civil_cases", F.lit(0.0)).alias("civil_cases")
    )


COUNTY_CASELOAD_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT county FROM court_reports),
p AS (SELECT DISTINCT date_range AS timeframe FROM court_reports),
s AS (
    SELECT county, date_range AS timeframe,
           sum(CASE WHEN regexp_full_match(trim(added), '[0-9]+(\\.[0-9]+)?') THEN CAST(trim(added) AS DOUBLE)
                    ELSE 0 END) AS civil_cases
    FROM court_reports GROUP BY ALL)
SELECT c.county, p.timeframe, coalesce(s.civil_cases, 0.0) AS civil_cases
FROM c CROSS JOIN p LEFT JOIN s ON s.county = c.county AND s.timeframe = p.timeframe
"""

_PERIOD = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) - ([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})$"


def _period_day(which: int) -> Column:
    """The first (1) or last (2) day of a period; null for text that is no date range."""
    return F.try_to_date(F.nullif(F.regexp_extract("timeframe", _PERIOD, which), F.lit("")), "M/d/yyyy")


def official_count_coverage(reports: DataFrame, cases: DataFrame, state: str = "TX") -> DataFrame:
    """Cases scraped in ``state`` beside those its courts reported, per county and period.

    Periods may overlap, so cases are first counted per county and filing day; only those
    counts meet the periods. A period that is not a date range has no scraped count.
    """
    official = county_caseload_totals(reports).select(
        "county", "timeframe", F.col("civil_cases").alias("official_cases"),
        _period_day(1).alias("first_day"), _period_day(2).alias("last_day"),
    )
    filed = latest_cases(cases, ["state", "county", "date_filed"]).where(F.col("state") == state)
    daily = filed.groupBy(F.col("county").alias("filed_in"), "date_filed").agg(F.count(F.lit(1)).alias("filed"))
    inside = (F.col("county") == F.col("filed_in")) & F.col("date_filed").between(F.col("first_day"), F.col("last_day"))
    known = F.col("first_day").isNotNull() & F.col("last_day").isNotNull()
    counted = official.join(daily, inside, "left").groupBy("county", "timeframe", "official_cases", known.alias("known")).agg(
        F.coalesce(F.sum("filed"), F.lit(0)).alias("filed")
    )
    scraped = F.when(F.col("known"), F.col("filed"))
    return counted.select(
        "county", "timeframe", "official_cases", scraped.alias("scraped_cases"),
        F.when(F.col("official_cases") != 0, scraped / F.col("official_cases")).alias("coverage"),
    )


OFFICIAL_COUNT_COVERAGE_SQL = f"""
WITH g AS (
    SELECT *, try_strptime(split_part(timeframe, ' - ', 1), '%m/%d/%Y')::DATE AS first_day,
           try_strptime(split_part(timeframe, ' - ', 2), '%m/%d/%Y')::DATE AS last_day
    FROM ({COUNTY_CASELOAD_TOTALS_SQL})),
c AS (SELECT county, date_filed FROM ({LATEST_CASES_SQL}) WHERE state = 'TX'),
n AS (
    SELECT g.county, g.timeframe, civil_cases AS official_cases,
           CASE WHEN first_day IS NOT NULL AND last_day IS NOT NULL THEN count(c.county) END AS scraped_cases
    FROM g LEFT JOIN c ON c.county = g.county AND c.date_filed BETWEEN first_day AND last_day
    GROUP BY g.county, g.timeframe, civil_cases, first_day, last_day)
SELECT *, CASE WHEN official_cases <> 0 THEN scraped_cases / official_cases END AS coverage FROM n
"""
