"""Filing-series jobs over the docket extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators import series as ops
from docketlake.sources.tables import read_table

# Renter-household county used as the denominator of each state's monthly rates.
HOUSEHOLD_COUNTIES = {"DE": "Kettering Fork County", "SC": "Corliss County"}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "docket_lines")


def standardize_docket_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both states' docket lines in one schema: state, filing date, case id and case type."""
    return ops.standardize_docket_sources(_lines(spark, data_dir))


def eviction_case_ids(spark: SparkSession, data_dir: str, state: str = "DE") -> DataFrame:
    """Case ids and filing dates of one state's eviction lines."""
    return ops.eviction_case_ids(_lines(spark, data_dir), state)


def eviction_filing_series(spark: SparkSession, data_dir: str, state: str = "DE",
                           cutoff: dt.date | None = None) -> DataFrame:
    """Daily year-over-year eviction filings with a prior-years baseline."""
    return ops.eviction_filing_series(_lines(spark, data_dir), state, cutoff)


def filing_series_wide(spark: SparkSession, data_dir: str, state: str = "DE",
                       cutoff: dt.date | None = None) -> DataFrame:
    """The daily series with one column per year and one for the baseline."""
    return ops.filing_series_wide(eviction_filing_series(spark, data_dir, state, cutoff))


def monthly_eviction_rates(spark: SparkSession, data_dir: str, state: str = "DE", county: str | None = None,
                           cutoff: dt.date | None = None) -> DataFrame:
    """Monthly eviction filings per 10,000 renter households, per year and baseline."""
    county = county or HOUSEHOLD_COUNTIES[state]
    return ops.monthly_eviction_rates(
        eviction_filing_series(spark, data_dir, state, cutoff), read_table(spark, data_dir, "renter_households"),
        state, county,
    )


def cumulative_filings(spark: SparkSession, data_dir: str, state: str = "DE",
                       cutoff: dt.date | None = None) -> DataFrame:
    """Running total of filings through the calendar per series."""
    return ops.cumulative_filings(eviction_filing_series(spark, data_dir, state, cutoff))


def rolling_weekly_filings(spark: SparkSession, data_dir: str, state: str = "DE", start: str = "01-01",
                           end: str = "12-30", cutoff: dt.date | None = None) -> DataFrame:
    """Seven-day trailing filing sums per series between two calendar days."""
    return ops.rolling_weekly_filings(eviction_filing_series(spark, data_dir, state, cutoff), start, end)
