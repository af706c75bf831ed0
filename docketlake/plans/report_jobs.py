"""Report jobs: representation, outcomes and durations for one county or all counties."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import reports as ops
from docketlake.session import new_run_dir
from docketlake.sources.sinks import write_csv
from docketlake.sources.tables import read_table


def _evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.eviction_cases(read_table(spark, data_dir, "court_cases"))


def _county_evictions(spark: SparkSession, data_dir: str, county: str) -> DataFrame:
    return ops.eviction_cases(read_table(spark, data_dir, "court_cases"), F.col("county") == county)


def _closed(spark: SparkSession, data_dir: str, county: str, years: tuple[int, int]) -> DataFrame:
    return ops.closed_cases(_county_evictions(spark, data_dir, county), county, years)


def eviction_case_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eviction case: representation class, recoded judgment and summed amount."""
    return ops.eviction_case_measures(read_table(spark, data_dir, "court_cases"))


def representation_headline(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                            years: tuple[int, int] = ops.MEMO_YEARS) -> DataFrame:
    """Headline counsel counts and rates for one county's closed evictions."""
    return ops.representation_headline(_closed(spark, data_dir, county, years))


def representation_share(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                         years: tuple[int, int] = ops.MEMO_YEARS) -> DataFrame:
    """Closed evictions per representation class and their share, largest first."""
    return ops.representation_share(_closed(spark, data_dir, county, years))


def yearly_representation(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                          years: tuple[int, int] = ops.MEMO_YEARS) -> DataFrame:
    """Per disposal year and in total: dispositions and counsel counts and rates."""
    return ops.yearly_representation(_closed(spark, data_dir, county, years))


def representation_rates_long(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                              years: tuple[int, int] = ops.MEMO_YEARS) -> DataFrame:
    """Yearly landlord and tenant counsel rates, one row per year and side."""
    return ops.representation_rates_long(yearly_representation(spark, data_dir, county, years))


def representation_summary_wide(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                                years: tuple[int, int] = ops.MEMO_YEARS) -> DataFrame:
    """Representation classes as columns with a counts row and a shares row."""
    return ops.representation_summary_wide(representation_share(spark, data_dir, county, years))


def duration_by_representation(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                               years: tuple[int, int] = ops.MEMO_YEARS) -> DataFrame:
    """Per class: count, median and mean days from filing to judgment."""
    return ops.duration_by_representation(_closed(spark, data_dir, county, years))


def writ_time_by_representation(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                                years: tuple[int, int] = ops.MEMO_YEARS) -> DataFrame:
    """Days from closure to writ per class, with a defendant row always present and a Total."""
    return ops.writ_time_by_representation(ops.writ_cases(_closed(spark, data_dir, county, years)))


def writ_time_by_year(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                      years: tuple[int, int] = ops.MEMO_YEARS) -> DataFrame:
    """Days from closure to writ per disposal year, with a Total."""
    return ops.writ_time_by_year(ops.writ_cases(_closed(spark, data_dir, county, years)))


def _run_date_folder(spark: SparkSession, job: str, run_date: dt.date | None) -> str:
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    return f"{new_run_dir(spark, job)}/{run_date.isoformat()}"


def writ_time_by_year_and_representation(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                                         years: tuple[int, int] = ops.MEMO_YEARS,
                                         run_date: dt.date | None = None) -> DataFrame:
    """Days to writ per disposal year and class, written as a CSV in a run-date folder,
    ordered by year then count descending."""
    result = ops.writ_time_by_year_and_representation(ops.writ_cases(_closed(spark, data_dir, county, years)))
    folder = _run_date_folder(spark, "writ_time_by_year_and_representation", run_date)
    write_csv(result, folder, single_file=True,
              order=[F.col("year_disposed"), F.desc("writs"), F.asc_nulls_last("representation")])
    return result


def yearly_writ_quartiles(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                          years: tuple[int, int] = ops.MEMO_YEARS, run_date: dt.date | None = None) -> DataFrame:
    """Per disposal year: minimum, quartiles and maximum of days to writ, written as a CSV."""
    result = ops.yearly_writ_quartiles(ops.writ_cases(_closed(spark, data_dir, county, years)))
    write_csv(result, _run_date_folder(spark, "yearly_writ_quartiles", run_date), single_file=True, order=["year_disposed"])
    return result


def approx_writ_quartiles_all_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of days to writ for every state, county and disposal year."""
    return ops.approx_writ_quartiles_all_counties(_evictions(spark, data_dir))


def outcome_share(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                  years: tuple[int, int] = ops.OUTCOME_YEARS) -> DataFrame:
    """Share of each recoded judgment within each representation class."""
    return ops.outcome_share(ops.outcome_cases(_county_evictions(spark, data_dir, county), county, years))


def judgment_category_order(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                            years: tuple[int, int] = ops.OUTCOME_YEARS) -> DataFrame:
    """Recoded judgments ordered by mean share across classes."""
    return ops.judgment_category_order(outcome_share(spark, data_dir, county, years))


def all_county_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counsel counts and rates for every state and county in one pass."""
    return ops.all_county_representation(_evictions(spark, data_dir))


def county_caseload_totals(spark: SparkSession, data_dir: str, counties: list[str] | None = None) -> DataFrame:
    """Official civil cases added per county and period on a full grid, written as one CSV
    with a row index in county and period order."""
    from docketlake.operators.official import county_caseload_totals as totals
    from docketlake.sources.sinks import with_row_index

    grid = totals(read_table(spark, data_dir, "court_reports"), counties)
    indexed = with_row_index(grid, ["county", "timeframe"])
    write_csv(indexed, new_run_dir(spark, "county_caseload_totals"), single_file=True, order=["index"])
    return grid


MEMO_SECTIONS = (
    "representation_headline", "representation_share", "representation_summary_wide", "yearly_representation",
    "representation_rates_long", "duration_by_representation", "writ_time_by_representation",
    "writ_time_by_year", "writ_time_by_year_and_representation", "yearly_writ_quartiles",
    "outcome_share", "judgment_category_order",
)


def representation_memo(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                        years: tuple[int, int] = ops.MEMO_YEARS,
                        outcome_years: tuple[int, int] = ops.OUTCOME_YEARS) -> DataFrame:
    """One county's representation and duration memo, every table written as a CSV.

    The county's current eviction cases are computed once and checkpointed; every memo
    table is then a small aggregate of them. Returns one row per table written: its name,
    folder and row count as read back from the written files.
    """
    evictions = _county_evictions(spark, data_dir, county).where(F.col("county") == county)
    evictions = evictions.checkpoint(eager=True)
    closed = ops.closed_cases(evictions, county, years)
    writs = ops.writ_cases(closed)
    share = ops.representation_share(closed)
    yearly = ops.yearly_representation(closed)
    outcomes = ops.outcome_share(ops.outcome_cases(evictions, county, outcome_years))
    tables = {
        "representation_headline": ops.representation_headline(closed),
        "representation_share": share,
        "representation_summary_wide": ops.representation_summary_wide(share),
        "yearly_representation": yearly,
        "representation_rates_long": ops.representation_rates_long(yearly),
        "duration_by_representation": ops.duration_by_representation(closed),
        "writ_time_by_representation": ops.writ_time_by_representation(writs),
        "writ_time_by_year": ops.writ_time_by_year(writs),
        "writ_time_by_year_and_representation": ops.writ_time_by_year_and_representation(writs),
        "yearly_writ_quartiles": ops.yearly_writ_quartiles(writs),
        "outcome_share": outcomes,
        "judgment_category_order": ops.judgment_category_order(outcomes),
    }
    run_dir = new_run_dir(spark, "representation_memo")
    for name in MEMO_SECTIONS:
        write_csv(tables[name], f"{run_dir}/{name}", single_file=True)
    # All sections read back in one pass; each file's header line is skipped, and only
    # the source file of each row is kept, so differing columns do not matter.
    written = (
        spark.read.option("header", "true").csv(f"{run_dir}/*/*.csv")
        .select(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1).alias("section"))
        .groupBy("section").agg(F.count(F.lit(1)).alias("rows"))
    )
    sections = spark.createDataFrame([(n, f"{run_dir}/{n}") for n in MEMO_SECTIONS], "section string, path string")
    return sections.join(written, "section", "left").select(
        "section", "path", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def memo_display_tables(spark: SparkSession, data_dir: str, county: str = ops.DEFAULT_COUNTY,
                        years: tuple[int, int] = ops.MEMO_YEARS) -> DataFrame:
    """The county memo's numbered tables with readable values, each written as a CSV in report order."""
    closed = _closed(spark, data_dir, county, years).checkpoint(eager=True)
    writs = ops.writ_cases(closed)
    by_count = [F.desc("writs"), F.asc_nulls_last("representation")]
    tables = {
        1: ops.display_table(ops.representation_share(closed), [F.col("rank")]),
        3: ops.display_table(ops.duration_by_representation(closed), [F.col("rank")]),
        4: ops.display_table(ops.writ_time_by_representation(writs), by_count),
        5: ops.display_table(ops.writ_time_by_year(writs), [F.col("year_disposed")]),
        6: ops.display_table(ops.yearly_representation(closed), [F.col("year_disposed")]),
    }
    run_dir = new_run_dir(spark, "memo_display_tables")
    for number, table in tables.items():
        titles = {c: c.replace("_", " ").replace("pct", "share").capitalize() for c in table.columns}
        write_csv(table, f"{run_dir}/table_{number}", single_file=True, order=["position"], titles=titles)
    return reduce(DataFrame.unionByName, [ops.display_measures(table, number) for number, table in tables.items()])


def county_filing_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cases filed per state, county, case type and month."""
    return ops.county_filing_trends(read_table(spark, data_dir, "court_cases"))


def official_count_coverage(spark: SparkSession, data_dir: str, state: str = "TX") -> DataFrame:
    """Scraped cases filed beside official cases added, per county and reporting period."""
    from docketlake.operators import official

    return official.official_count_coverage(
        read_table(spark, data_dir, "court_reports"), read_table(spark, data_dir, "court_cases"), state
    )
