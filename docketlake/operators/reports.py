"""Representation, outcome and duration reports over eviction cases.

Every report starts from the current row of each case (``latest_cases``), narrowed to
evictions, then to one county and a range of years where the report is about one
county. The county-wide aggregations all combine map-side, so a county holding a large
share of the rows costs one partial aggregate per map task, not one hot reducer. Windows
in these reports run over already-aggregated rows (a handful of classes or years).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions.cases import (
    BOTH, DEFENDANT_ONLY, NEITHER, PLAINTIFF_ONLY, recode_judgment, representation_class,
)
from docketlake.functions.values import sum_present
from docketlake.functions.format import format_days, format_percent
from docketlake.operators.cases import LATEST_CASES_SQL, latest_cases, latest_cases_matching

DEFAULT_COUNTY = "Harlow County"
MEMO_YEARS = (2017, 2022)
OUTCOME_YEARS = (2016, 2022)
QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
# Case columns the reports read; the rest are pruned at the scan.
REPORT_COLUMNS = (
    "state", "county", "clean_case_type", "date_filed", "date_disposed", "judgment",
    "any_plaintiff_represented", "any_defendant_represented", "principal_amount", "other_amount",
    "filing_to_judgment", "days_disposition_to_writ",
)


def _p() -> Column:
    return F.col("any_plaintiff_represented")


def _d() -> Column:
    return F.col("any_defendant_represented")


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, F.lit(100.0) * part / whole)


def _rank_by(count_col: str, label: str = "representation") -> Column:
    return F.row_number().over(Window.orderBy(F.desc(count_col), F.asc_nulls_last(label)))


# ---------------------------------------------------------------------------------------
# Cases the reports are about
# ---------------------------------------------------------------------------------------


def eviction_cases(cases: DataFrame, narrow_to: Column | None = None) -> DataFrame:
    """Current eviction cases with their representation class, recoded judgment and amount.

    ``narrow_to`` is an optional row predicate the caller applies afterwards anyway (for
    example one county); it lets only cases with a matching scrape reach the shuffle.
    """
    evictions = F.col("clean_case_type") == "eviction"
    if narrow_to is not None:
        current = latest_cases_matching(cases, evictions & narrow_to, REPORT_COLUMNS)
    else:
        current = latest_cases(cases, REPORT_COLUMNS)
    return (
        current
        .where(evictions)
        .withColumn("representation", representation_class(_p(), _d()))
        .withColumn("judgment_recoded", recode_judgment("judgment"))
        .withColumn("principal_plus_other", sum_present("principal_amount", "other_amount"))
        .withColumn("year_disposed", F.year("date_disposed"))
    )


def eviction_case_measures(cases: DataFrame) -> DataFrame:
    """Per eviction case: county, representation class, recoded judgment, summed amount."""
    return eviction_cases(cases).select("case_key", "county", "representation", "judgment_recoded", "principal_plus_other")


def closed_cases(evictions: DataFrame, county: str = DEFAULT_COUNTY, years: tuple[int, int] = MEMO_YEARS) -> DataFrame:
    """One county's eviction cases disposed in the inclusive year range."""
    return evictions.where((F.col("county") == county) & F.col("year_disposed").between(years[0], years[1]))


def writ_cases(closed: DataFrame) -> DataFrame:
    """Closed cases with a known, non-negative time from closure to writ."""
    return closed.where(F.col("days_disposition_to_writ") >= 0)


REPRESENTATION_SQL = """
CASE WHEN any_plaintiff_represented AND any_defendant_represented THEN 'Both parties represented'
     WHEN NOT any_plaintiff_represented AND NOT any_defendant_represented THEN 'Neither party represented'
     WHEN any_defendant_represented AND NOT any_plaintiff_represented THEN 'Defendant represented'
     WHEN NOT any_defendant_represented AND any_plaintiff_represented THEN 'Plaintiff represented' END
"""

JUDGMENT_RECODED_SQL = """
CASE WHEN judgment IS NULL THEN 'appealed' WHEN judgment = 'not found/unserved' THEN 'unserved'
     WHEN judgment = 'transfer/change of venue' THEN 'transfer' ELSE judgment END
"""

EVICTION_CASES_SQL = f"""
SELECT *, {REPRESENTATION_SQL} AS representation, {JUDGMENT_RECODED_SQL} AS judgment_recoded,
       coalesce(principal_amount + other_amount, principal_amount, other_amount) AS principal_plus_other,
       year(date_disposed) AS year_disposed
FROM ({LATEST_CASES_SQL}) WHERE clean_case_type = 'eviction'
"""

EVICTION_CASE_MEASURES_SQL = f"""
SELECT case_key, county, representation, judgment_recoded, principal_plus_other FROM ({EVICTION_CASES_SQL})
"""

CLOSED_CASES_SQL = f"""
SELECT * FROM ({EVICTION_CASES_SQL}) WHERE county = 'Harlow County' AND year_disposed BETWEEN 2017 AND 2022
"""

WRIT_CASES_SQL = f"SELECT * FROM ({CLOSED_CASES_SQL}) WHERE days_disposition_to_writ >= 0"

# ---------------------------------------------------------------------------------------
# Headline, shares and yearly representation
# ---------------------------------------------------------------------------------------


def representation_headline(closed: DataFrame) -> DataFrame:
    """One row of counts and percentages of landlord and tenant counsel and of each class."""
    n = F.count(F.lit(1))
    rep = F.col("representation")
    agg = closed.agg(
        n.alias("closed_cases"),
        F.count_if(_p()).alias("landlords_represented"),
        F.count_if(_d()).alias("tenants_represented"),
        F.count_if(rep == BOTH).alias("both_represented"),
        F.count_if(rep == NEITHER).alias("neither_represented"),
        F.count_if(rep == PLAINTIFF_ONLY).alias("plaintiff_represented"),
        F.count_if(rep == DEFENDANT_ONLY).alias("defendant_represented"),
    )
    return agg.select(
        "closed_cases", "landlords_represented", "tenants_represented",
        _pct(F.col("landlords_represented"), F.col("closed_cases")).alias("landlord_pct"),
        _pct(F.col("tenants_represented"), F.col("closed_cases")).alias("tenant_pct"),
        "both_represented", "neither_represented", "plaintiff_represented", "defendant_represented",
    )


REPRESENTATION_HEADLINE_SQL = f"""
SELECT count(*) AS closed_cases,
       count(*) FILTER (WHERE any_plaintiff_represented) AS landlords_represented,
       count(*) FILTER (WHERE any_defendant_represented) AS tenants_represented,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE any_plaintiff_represented) / count(*) END AS landlord_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE any_defendant_represented) / count(*) END AS tenant_pct,
       count(*) FILTER (WHERE representation = 'Both parties represented') AS both_represented,
       count(*) FILTER (WHERE representation = 'Neither party represented') AS neither_represented,
       count(*) FILTER (WHERE representation = 'Plaintiff represented') AS plaintiff_represented,
       count(*) FILTER (WHERE representation = 'Defendant represented') AS defendant_represented
FROM ({CLOSED_CASES_SQL})
"""


def representation_share(closed: DataFrame) -> DataFrame:
    """Cases per representation class (null class included) and percent of all, largest first."""
    counts = closed.groupBy("representation").agg(F.count(F.lit(1)).alias("cases"))
    return counts.select(
        "representation", "cases",
        (F.lit(100.0) * F.col("cases") / F.sum("cases").over(Window.partitionBy())).alias("pct"),
        _rank_by("cases").alias("rank"),
    )


REPRESENTATION_SHARE_SQL = f"""
SELECT representation, count(*) AS cases, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       row_number() OVER (ORDER BY count(*) DESC, representation ASC NULLS LAST) AS rank
FROM ({CLOSED_CASES_SQL}) GROUP BY representation
"""


def _flag_sum(flag: Column) -> Column:
    # R's sum without na.rm: one missing flag makes the whole sum missing.
    return F.when(F.count(flag) == F.count(F.lit(1)), F.sum(flag.cast("int")).cast("bigint"))


def _always_present(table: DataFrame, column: str, rows: Sequence[str], count: str) -> DataFrame:
    """Add a row with a zero ``count`` for each of ``rows`` that ``column`` lacks. (A rollup of
    no rows has no total.)"""
    domain = table.sparkSession.createDataFrame([(r,) for r in rows], f"{column} string")
    columns = [F.coalesce(count, F.lit(0)).cast("bigint").alias(count) if c == count else c for c in table.columns]
    return table.join(domain, column, "full_outer").select(columns)


def yearly_representation(closed: DataFrame) -> DataFrame:
    """Per disposal year and in total: cases and counsel counts and rates.

    A one-level rollup gives the yearly rows and the Total in one aggregation; the
    Total's sums are null exactly when some year's sum is, as summing the years would give.
    """
    agg = closed.rollup("year_disposed").agg(
        F.grouping("year_disposed").alias("_total"),
        F.count(F.lit(1)).alias("dispositions"),
        _flag_sum(_p()).alias("landlords_represented"),
        _flag_sum(_d()).alias("tenants_represented"),
    )
    rates = agg.select(
        F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("year_disposed").cast("string")).alias("year_disposed"),
        "dispositions", "landlords_represented", "tenants_represented",
        _pct(F.col("landlords_represented"), F.col("dispositions")).alias("landlord_rep_rate"),
        _pct(F.col("tenants_represented"), F.col("dispositions")).alias("tenant_rep_rate"),
    )
    return _always_present(rates, "year_disposed", ["Total"], "dispositions")


YEARLY_REPRESENTATION_SQL = f"""
WITH y AS (
    SELECT CAST(year_disposed AS VARCHAR) AS year_disposed, count(*) AS dispositions,
           CASE WHEN count(any_plaintiff_represented) = count(*) THEN sum(any_plaintiff_represented::INT) END
               AS landlords_represented,
           CASE WHEN count(any_defendant_represented) = count(*) THEN sum(any_defendant_represented::INT) END
               AS tenants_represented
    FROM ({CLOSED_CASES_SQL}) GROUP BY year_disposed),
t AS (
    SELECT 'Total' AS year_disposed, coalesce(sum(dispositions), 0) AS dispositions,
           CASE WHEN count(landlords_represented) = count(*) THEN sum(landlords_represented) END AS landlords_represented,
           CASE WHEN count(tenants_represented) = count(*) THEN sum(tenants_represented) END AS tenants_represented
    FROM y)
SELECT year_disposed, dispositions::BIGINT AS dispositions, landlords_represented::BIGINT AS landlords_represented,
       tenants_represented::BIGINT AS tenants_represented,
       100.0 * landlords_represented / dispositions AS landlord_rep_rate,
       100.0 * tenants_represented / dispositions AS tenant_rep_rate
FROM (SELECT * FROM y UNION ALL SELECT * FROM t)
"""


def representation_rates_long(yearly: DataFrame) -> DataFrame:
    """Yearly landlord and tenant rates as one row per year and side, for charting."""
    years = yearly.where(F.col("year_disposed") != "Total")
    return years.select(
        F.col("year_disposed").cast("int").alias("year_disposed"),
        F.explode(F.array(
            F.struct(F.lit("Landlord").alias("party_type"), F.col("landlord_rep_rate").alias("percent_represented")),
            F.struct(F.lit("Tenant").alias("party_type"), F.col("tenant_rep_rate").alias("percent_represented")),
        )).alias("s"),
    ).select("year_disposed", "s.party_type", "s.percent_represented")


REPRESENTATION_RATES_LONG_SQL = f"""
SELECT CAST(year_disposed AS INTEGER) AS year_disposed, 'Landlord' AS party_type, landlord_rep_rate AS percent_represented
FROM ({YEARLY_REPRESENTATION_SQL}) WHERE year_disposed <> 'Total'
UNION ALL
SELECT CAST(year_disposed AS INTEGER), 'Tenant', tenant_rep_rate FROM ({YEARLY_REPRESENTATION_SQL}) WHERE year_disposed <> 'Total'
"""

SUMMARY_COLUMNS = {
    BOTH: "both_parties_represented",
    NEITHER: "neither_party_represented",
    PLAINTIFF_ONLY: "plaintiff_represented",
    DEFENDANT_ONLY: "defendant_represented",
}


def representation_summary_wide(share: DataFrame) -> DataFrame:
    """Classes as columns; one row of case counts and one of percentages (null class left out)."""
    rep = F.col("representation")

    def row(measure: str, value: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            *[F.coalesce(F.first(F.when(rep == cls, F.col(value)), ignorenulls=True).cast("double"), F.lit(0.0)).alias(name)
              for cls, name in SUMMARY_COLUMNS.items()],
        )

    return share.agg(F.array(row("cases", "cases"), row("pct", "pct")).alias("rows")).select(
        F.inline("rows")
    )


REPRESENTATION_SUMMARY_WIDE_SQL = f"""
WITH s AS ({REPRESENTATION_SHARE_SQL})
SELECT 'cases' AS measure,
       coalesce(max(cases) FILTER (representation = 'Both parties represented'), 0)::DOUBLE AS both_parties_represented,
       coalesce(max(cases) FILTER (representation = 'Neither party represented'), 0)::DOUBLE AS neither_party_represented,
       coalesce(max(cases) FILTER (representation = 'Plaintiff represented'), 0)::DOUBLE AS plaintiff_represented,
       coalesce(max(cases) FILTER (representation = 'Defendant represented'), 0)::DOUBLE AS defendant_represented
FROM s
UNION ALL
SELECT 'pct',
       coalesce(max(pct) FILTER (representation = 'Both parties represented'), 0),
       coalesce(max(pct) FILTER (representation = 'Neither party represented'), 0),
       coalesce(max(pct) FILTER (representation = 'Plaintiff represented'), 0),
       coalesce(max(pct) FILTER (representation = 'Defendant represented'), 0)
FROM s
"""

# ---------------------------------------------------------------------------------------
# Durations and writ times
# ---------------------------------------------------------------------------------------


def duration_by_representation(closed: DataFrame, value: str = "filing_to_judgment") -> DataFrame:
    """Per class: count of known durations, their median and mean; ranked by that count."""
    agg = closed.groupBy("representation").agg(
        F.count(value).alias("closed_cases"),
        F.median(value).alias("median_duration"),
        F.avg(value).alias("avg_duration"),
    )
    return agg.withColumn("rank", _rank_by("closed_cases"))


DURATION_BY_REPRESENTATION_SQL = f"""
SELECT representation, count(filing_to_judgment) AS closed_cases,
       quantile_cont(filing_to_judgment, 0.5) AS median_duration, avg(filing_to_judgment) AS avg_duration,
       row_number() OVER (ORDER BY count(filing_to_judgment) DESC, representation ASC NULLS LAST) AS rank
FROM ({CLOSED_CASES_SQL}) GROUP BY representation
"""

_WRIT = "days_disposition_to_writ"


def _writ_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("writs"),
        F.median(_WRIT).alias("median_days"),
        F.avg(_WRIT).alias("avg_days"),
    ]


def writ_time_by_representation(writs: DataFrame, always: Sequence[str] = (DEFENDANT_ONLY,)) -> DataFrame:
    """Per class (null class included), plus an always-present row for each class in
    ``always`` and a Total: count, median and mean days from closure to writ.

    The classes and the Total come from one rollup; the always-present rows are added by
    a full outer join with a literal list of class names, so the aggregate is computed once.
    """
    agg = writs.rollup("representation").agg(F.grouping("representation").alias("_total"), *_writ_measures())
    agg = agg.select(
        F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("representation")).alias("representation"),
        "writs", "median_days", "avg_days",
    )
    return _always_present(agg, "representation", [*always, "Total"], "writs")


WRIT_TIME_BY_REPRESENTATION_SQL = f"""
WITH w AS ({WRIT_CASES_SQL}),
g AS (
    SELECT representation, count(*) AS writs, quantile_cont(days_disposition_to_writ, 0.5) AS median_days,
           avg(days_disposition_to_writ) AS avg_days FROM w GROUP BY representation
    UNION ALL
    SELECT 'Total', count(*), quantile_cont(days_disposition_to_writ, 0.5), avg(days_disposition_to_writ) FROM w)
SELECT * FROM g
UNION ALL
SELECT 'Defendant represented', 0, NULL, NULL
WHERE NOT EXISTS (SELECT 1 FROM g WHERE representation = 'Defendant represented')
"""


def writ_time_by_year(writs: DataFrame) -> DataFrame:
    """Per disposal year (as text) and in total: count, median and mean days to writ."""
    agg = writs.rollup("year_disposed").agg(F.grouping("year_disposed").alias("_total"), *_writ_measures())
    table = agg.select(
        F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("year_disposed").cast("string")).alias("year_disposed"),
        "writs", "median_days", "avg_days",
    )
    return _always_present(table, "year_disposed", ["Total"], "writs")


WRIT_TIME_BY_YEAR_SQL = f"""
WITH w AS ({WRIT_CASES_SQL})
SELECT CAST(year_disposed AS VARCHAR) AS year_disposed, count(*) AS writs,
       quantile_cont(days_disposition_to_writ, 0.5) AS median_days, avg(days_disposition_to_writ) AS avg_days
FROM w GROUP BY year_disposed
UNION ALL
SELECT 'Total', count(*), quantile_cont(days_disposition_to_writ, 0.5), avg(days_disposition_to_writ) FROM w
"""


def writ_time_by_year_and_representation(writs: DataFrame) -> DataFrame:
    """Per disposal year and class: count, median and mean days to writ; no totals."""
    return writs.groupBy("year_disposed", "representation").agg(*_writ_measures())


WRIT_TIME_BY_YEAR_AND_REPRESENTATION_SQL = f"""
SELECT year_disposed, representation, count(*) AS writs,
       quantile_cont(days_disposition_to_writ, 0.5) AS median_days, avg(days_disposition_to_writ) AS avg_days
FROM ({WRIT_CASES_SQL}) GROUP BY year_disposed, representation
"""


def yearly_writ_quartiles(writs: DataFrame, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Per disposal year: exact, linearly interpolated percentiles of days to writ.

    The exact percentile keeps a count per distinct value of each group; day counts take
    few distinct values, so the state stays small however many cases a year has.
    """
    q = F.percentile(_WRIT, F.array(*[F.lit(float(p)) for p in probs]))
    names = [f"p{int(round(p * 100))}" for p in probs]
    agg = writs.groupBy("year_disposed").agg(q.alias("_q"))
    return agg.select("year_disposed", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


YEARLY_WRIT_QUARTILES_SQL = f"""
SELECT year_disposed,
       quantile_cont(days_disposition_to_writ, 0.0) AS p0, quantile_cont(days_disposition_to_writ, 0.25) AS p25,
       quantile_cont(days_disposition_to_writ, 0.5) AS p50, quantile_cont(days_disposition_to_writ, 0.75) AS p75,
       quantile_cont(days_disposition_to_writ, 1.0) AS p100
FROM ({WRIT_CASES_SQL}) GROUP BY year_disposed
"""


def approx_writ_quartiles_all_counties(evictions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of days to writ for every state, county and disposal year at
    once, from mergeable quantile sketches (rank error at most ``n / accuracy``)."""
    w = evictions.where(F.col("date_disposed").isNotNull() & (F.col(_WRIT) >= 0))
    agg = w.groupBy("state", "county", "year_disposed").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(_WRIT, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "state", "county", "year_disposed", "n",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p25", "p50", "p75"))],
    )


# ---------------------------------------------------------------------------------------
# Outcome shares and category order
# ---------------------------------------------------------------------------------------


def outcome_cases(evictions: DataFrame, county: str = DEFAULT_COUNTY, years: tuple[int, int] = OUTCOME_YEARS) -> DataFrame:
    """One county's disposed eviction filings of the filing years, with a known class."""
    return evictions.where(
        (F.col("county") == county)
        & F.year("date_filed").between(years[0], years[1])
        & F.col("date_disposed").isNotNull()
        & F.col("representation").isNotNull()
    )


def outcome_share(outcomes: DataFrame) -> DataFrame:
    """Per class and recoded judgment: count, rate within the class and percent."""
    counts = outcomes.groupBy("representation", F.col("judgment_recoded").alias("judgment")).agg(
        F.count(F.lit(1)).alias("count")
    )
    rate = F.col("count") / F.sum("count").over(Window.partitionBy("representation"))
    return counts.withColumn("rate", rate).withColumn("percents", F.lit(100.0) * F.col("rate"))


OUTCOME_SHARE_SQL = f"""
SELECT representation, judgment_recoded AS judgment, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY representation) AS rate,
       100.0 * (count(*) / sum(count(*)) OVER (PARTITION BY representation)) AS percents
FROM ({EVICTION_CASES_SQL})
WHERE county = 'Harlow County' AND year(date_filed) BETWEEN 2016 AND 2022 AND date_disposed IS NOT NULL
  AND representation IS NOT NULL
GROUP BY representation, judgment_recoded
"""


def judgment_category_order(shares: DataFrame) -> DataFrame:
    """Judgments by descending mean rate over the classes in which they occur."""
    means = shares.groupBy("judgment").agg(F.avg("rate").alias("mean_rate"))
    return means.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_rate"), F.asc("judgment"))))


JUDGMENT_CATEGORY_ORDER_SQL = f"""
SELECT judgment, avg(rate) AS mean_rate, row_number() OVER (ORDER BY avg(rate) DESC, judgment ASC) AS rank
FROM ({OUTCOME_SHARE_SQL}) GROUP BY judgment
"""

# ---------------------------------------------------------------------------------------
# All counties in one pass
# ---------------------------------------------------------------------------------------


def all_county_representation(evictions: DataFrame) -> DataFrame:
    """Per state, county and disposal year: dispositions, counsel counts, missing flags, rates."""
    agg = evictions.where(F.col("date_disposed").isNotNull()).groupBy("state", "county", "year_disposed").agg(
        F.count(F.lit(1)).alias("dispositions"),
        F.count_if(_p()).alias("landlords_represented"),
        F.count_if(_d()).alias("tenants_represented"),
        F.count_if(_p().isNull() | _d().isNull()).alias("flags_missing"),
    )
    return agg.withColumn("landlord_rep_rate", _pct(F.col("landlords_represented"), F.col("dispositions"))).withColumn(
        "tenant_rep_rate", _pct(F.col("tenants_represented"), F.col("dispositions"))
    )


ALL_COUNTY_REPRESENTATION_SQL = f"""
SELECT state, county, year_disposed, count(*) AS dispositions,
       count(*) FILTER (WHERE any_plaintiff_represented) AS landlords_represented,
       count(*) FILTER (WHERE any_defendant_represented) AS tenants_represented,
       count(*) FILTER (WHERE any_plaintiff_represented IS NULL OR any_defendant_represented IS NULL) AS flags_missing,
       100.0 * count(*) FILTER (WHERE any_plaintiff_represented) / count(*) AS landlord_rep_rate,
       100.0 * count(*) FILTER (WHERE any_defendant_represented) / count(*) AS tenant_rep_rate
FROM ({EVICTION_CASES_SQL}) WHERE date_disposed IS NOT NULL
GROUP BY state, county, year_disposed
"""


def county_filing_trends(cases: DataFrame) -> DataFrame:
    """Current cases filed per state, county, case type and filing month, for dashboards.

    One pass over the current rows of every case; the counts combine map-side, so the
    county holding a large share of the rows is no hotter than any other.
    """
    current = latest_cases(cases, ["state", "county", "clean_case_type", "date_filed"])
    return current.groupBy(
        "state", "county", "clean_case_type", F.trunc("date_filed", "month").alias("filing_month")
    ).agg(F.count(F.lit(1)).alias("filings"))


COUNTY_FILING_TRENDS_SQL = f"""
SELECT state, county, clean_case_type, CAST(date_trunc('month', date_filed) AS DATE) AS filing_month,
       count(*) AS filings
FROM ({LATEST_CASES_SQL}) GROUP BY ALL
"""


def display_table(table: DataFrame, order: Sequence[Column]) -> DataFrame:
    """A small memo table as readers see it: every value as text, and each row's ``position``.

    The first column labels the rows; a 'Total' row comes last. Percentages have one decimal,
    averages are whole days, medians keep their half days except in the Total.
    """
    label = table.columns[0]
    total = F.col(label).eqNullSafe(F.lit("Total"))

    def text(name: str) -> Column:
        if name.startswith("pct") or name.endswith("_rate"):
            return format_percent(name)
        if name.startswith("avg_"):
            return format_days(name, 0)
        if name.startswith("median_"):
            return F.when(total, format_days(name, 0)).otherwise(format_days(name))
        return F.coalesce(F.col(name).cast("string"), F.lit("n/a"))

    # A memo table has one row per class or year.
    position = F.row_number().over(Window.orderBy(total, *order))
    return table.select(position.alias("position"), label, *[text(c).alias(c) for c in table.columns[1:] if c != "rank"])


def display_measures(table: DataFrame, table_no: int) -> DataFrame:
    """A ``display_table`` as one row per result row and measure."""
    _, label, *measures = table.columns
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    return table.select(F.lit(table_no).alias("table_no"), "position", F.col(label).alias("row_label"), cells.alias("_cell")).select(
        "table_no", "position", "row_label", "_cell.measure", "_cell.value")
