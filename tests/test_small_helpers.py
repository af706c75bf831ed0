"""Display formatting, opt-in first rows and the optional 12-31 calendar day."""

from __future__ import annotations

from docketlake.functions.format import format_count, format_days, format_percent
from docketlake.operators.ordering import first_n
from docketlake.operators.series import eviction_filing_series


def test_formatting(spark):
    df = spark.createDataFrame([(12.5, 7.0, 1234), (33.333, 2.25, None), (None, None, 5)], "p double, d double, n long")
    got = [tuple(r) for r in df.select(format_percent("p"), format_days("d"), format_count("n")).collect()]
    assert got == [("12.5%", "7 days", "1,234"), ("33.3%", "2.2 days", "n/a"), ("n/a", "n/a", "5")]


def test_first_n_is_ordered(spark):
    df = spark.range(0, 1000).selectExpr("(id * 37) % 1000 AS k").repartition(5)
    assert [r.k for r in first_n(df, 3, ["k"]).collect()] == [0, 1, 2]


def test_include_dec31(spark):
    rows = [("DE", 2019, 12, 31, "[{case_id=JP13-1, case_type=61 - JP LANDLORD TENANT}]", None)]
    lines = spark.createDataFrame(rows, "state string, year int, month int, day int, case_description string, "
                                        "case_information string")
    got = {(r.series, r.month_day): r.filings for r in eviction_filing_series(lines, include_dec31=True).collect()}
    assert got[("2019", "12-31")] == 1.0
    assert len(got) == 2 * 366
