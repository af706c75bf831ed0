"""Case and party roll-ups over the standardized court tables.

Every roll-up here is a single hash-partitioned aggregation keyed by ``case_key`` (or
``case_key, party_type``): Spark combines map-side before the shuffle, and joins
between roll-ups on the same key reuse that partitioning instead of shuffling again.

Each operator has a DuckDB statement beside it that states the same result over the
raw tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions.cases import CLOSING_RESULTS, is_represented, last_hearing_result
from docketlake.functions.values import parse_money

# ---------------------------------------------------------------------------------------
# Latest row per key
# ---------------------------------------------------------------------------------------


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key, all columns unchanged.

    Implemented as ``max_by`` over a struct of the whole row, so Spark keeps only one
    candidate row per key on each map task before the shuffle (a partial aggregate),
    instead of sorting every scrape of every case.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.max_by(row, order_struct).alias("_latest")).select(
        *[F.col("_latest").getField(c).alias(c) for c in cols]
    )


def latest_cases(cases: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One current row per case: the scrape with the largest ``scraped_at``, then ``scrape_id``.

    A scrape that lands years late never replaces a newer one, because the choice is by
    ``scraped_at`` and not by arrival. Pass ``columns`` to keep only those (plus the key
    and ordering columns): the whole-row struct of the aggregate would otherwise stop
    Catalyst from pruning columns at the Parquet scan.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["case_key", "scraped_at", "scrape_id", *columns]))
        cases = cases.select(*keep)
    return latest_per_key(cases, "case_key", ["scraped_at", "scrape_id"])


def latest_cases_matching(cases: DataFrame, predicate: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Current rows of the cases whose current row satisfies ``predicate``.

    If a case's latest scrape satisfies a row predicate, some scrape of it does. So the
    scrapes are first narrowed to cases with at least one matching scrape (a semi join on
    the matching keys, broadcast by adaptive execution when they are few), the latest row
    is taken over those cases only, and the predicate is applied again. A one-county
    report then shuffles that county's scrapes, not the whole table.
    """
    keys = cases.where(predicate).select("case_key").distinct()
    narrowed = cases.join(keys, "case_key", "left_semi")
    return latest_cases(narrowed, columns).where(predicate)


def latest_records(records: DataFrame) -> DataFrame:
    """The latest unstandardized record per case: largest ``scraped_at``, then the larger
    attorney-fee text, a null fee text losing to any other."""
    fees = F.col("judgment_information").getField("attorney_fees")
    return latest_per_key(records, "case_key", ["scraped_at", fees.isNotNull(), fees])


LATEST_CASES_SQL = """
SELECT * FROM court_cases
QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY scraped_at DESC, scrape_id DESC) = 1
"""

LATEST_RECORDS_SQL = """
SELECT * FROM case_records
QUALIFY row_number() OVER (
    PARTITION BY case_key
    ORDER BY scraped_at DESC, judgment_information.attorney_fees DESC NULLS LAST) = 1
"""

DEDUPE_CASES_SQL = LATEST_CASES_SQL

# ---------------------------------------------------------------------------------------
# Defendant classification and ordered party arrays
# ---------------------------------------------------------------------------------------


def classify_cases(parties: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per case with defendants: commercial if any defendant is an entity, uncertain if any
    defendant's label score is below ``threshold``. Null labels and scores count as
    person and certain; repeated rows change nothing."""
    defendants = parties.where(F.col("party_type") == "defendant")
    return defendants.groupBy("case_key").agg(
        F.when(F.bool_or(F.col("party_label") == "entity"), "commercial")
        .otherwise("non-commercial")
        .alias("eviction_type"),
        F.when(F.bool_or(F.col("party_label_score") < F.lit(threshold)), "uncertain")
        .otherwise("certain")
        .alias("eviction_type_certainty"),
    )


CLASSIFY_CASES_SQL = """
SELECT case_key,
       CASE WHEN bool_or(party_label = 'entity') THEN 'commercial' ELSE 'non-commercial' END
           AS eviction_type,
       CASE WHEN bool_or(party_label_score < 0.9) THEN 'uncertain' ELSE 'certain' END
           AS eviction_type_certainty
FROM case_parties
WHERE party_type = 'defendant'
GROUP BY case_key
"""


def _party_sort_struct() -> Column:
    # Ascending with nulls last on each field: a leading "is null" flag per field.
    fields = ["ordinality_in_party_type", "party_name", "party_label", "party_label_score"]
    parts = []
    for f in fields:
        parts += [F.col(f).isNull().alias(f"{f}_null"), F.col(f).alias(f)]
    return F.struct(*parts)


def ordered_party_arrays(parties: DataFrame, keys: Sequence[str] = ("case_key", "party_type")) -> DataFrame:
    """Per case and party type: names, labels and scores as aligned arrays in party order.

    Order is ordinality, then name, label and score, each ascending with nulls last;
    nulls stay in the arrays. Exact duplicate rows count once: the rows are collected as
    a set of whole-row structs, so de-duplication and the roll-up share one shuffle.
    """
    whole_row = F.struct(*[F.col(c) for c in parties.columns])
    collected = parties.groupBy(*keys).agg(
        F.collect_set(F.struct(_party_sort_struct().alias("k"), whole_row.alias("r"))).alias("rows")
    )
    ordered = F.transform(F.array_sort("rows"), lambda x: x.getField("r"))
    return collected.select(
        *keys,
        F.transform(ordered, lambda r: r.getField("party_name")).alias("party_names"),
        F.transform(ordered, lambda r: r.getField("party_label")).alias("party_labels"),
        F.transform(ordered, lambda r: r.getField("party_label_score")).alias("party_label_scores"),
    )


ORDERED_PARTY_ARRAYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM case_parties)
SELECT case_key, party_type,
       list(party_name ORDER BY ordinality_in_party_type ASC NULLS LAST, party_name ASC NULLS LAST,
            party_label ASC NULLS LAST, party_label_score ASC NULLS LAST) AS party_names,
       list(party_label ORDER BY ordinality_in_party_type ASC NULLS LAST, party_name ASC NULLS LAST,
            party_label ASC NULLS LAST, party_label_score ASC NULLS LAST) AS party_labels,
       list(party_label_score ORDER BY ordinality_in_party_type ASC NULLS LAST, party_name ASC NULLS LAST,
            party_label ASC NULLS LAST, party_label_score ASC NULLS LAST) AS party_label_scores
FROM d
GROUP BY case_key, party_type
"""

# ---------------------------------------------------------------------------------------
# Attorney fees and case flags
# ---------------------------------------------------------------------------------------


def case_attorney_fees(cases: DataFrame, records: DataFrame) -> DataFrame:
    """Per case of ``cases``: last hearing result and parsed attorney fees of its latest record.

    Cases without a record get nulls. Both sides are reduced to one row per case before
    the join, so the join is one-to-one and co-partitioned on ``case_key``.
    """
    keys = cases.select("case_key").distinct()
    rec = latest_records(records).select(
        "case_key",
        last_hearing_result("hearing_information").alias("last_hearing_result"),
        parse_money(F.col("judgment_information").getField("attorney_fees")).alias("attorney_fees"),
    )
    return keys.join(rec, "case_key", "left")


def _parse_money_sql(expr: str) -> str:
    cleaned = f"trim(replace(replace({expr}, '$', ''), ',', ''))"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN CAST({cleaned} AS DOUBLE) END"
    )


CASE_ATTORNEY_FEES_SQL = f"""
WITH keys AS (SELECT DISTINCT case_key FROM court_cases),
rec AS ({LATEST_RECORDS_SQL})
SELECT k.case_key,
       (r.hearing_information[-1]).result AS last_hearing_result,
       {_parse_money_sql('r.judgment_information.attorney_fees')} AS attorney_fees
FROM keys k LEFT JOIN rec r USING (case_key)
"""


def case_flags(cases: DataFrame, parties: DataFrame, records: DataFrame,
               closing_results: Sequence[str] = CLOSING_RESULTS) -> DataFrame:
    """Per case: whether each side had counsel and whether the case is closed.

    A side is represented if any of its parties is (null when the case has no party of
    that side). A case is closed when its latest scrape has a non-blank judgment or a
    hearing of its latest record ended in one of ``closing_results``.
    """
    latest = latest_cases(cases, ["judgment"]).select(
        "case_key",
        (F.col("judgment").isNotNull() & (F.trim("judgment") != "")).alias("has_judgment"),
    )
    rep = is_represented("attorney")
    sides = parties.groupBy("case_key").agg(
        F.bool_or(F.when(F.col("party_type") == "plaintiff", rep)).alias("any_plaintiff_represented"),
        F.bool_or(F.when(F.col("party_type") == "defendant", rep)).alias("any_defendant_represented"),
    )
    results = F.array(*[F.lit(r) for r in closing_results])
    hearing = latest_records(records).select(
        "case_key",
        F.coalesce(
            F.exists("hearing_information", lambda h: F.array_contains(results, h.getField("result"))),
            F.lit(False),
        ).alias("closing_hearing"),
    )
    return (
        latest.join(sides, "case_key", "left")
        .join(hearing, "case_key", "left")
        .select(
            "case_key",
            "any_plaintiff_represented",
            "any_defendant_represented",
            (F.col("has_judgment") | F.coalesce(F.col("closing_hearing"), F.lit(False))).alias("closed"),
        )
    )


CASE_FLAGS_SQL = f"""
WITH latest AS ({LATEST_CASES_SQL}),
rec AS ({LATEST_RECORDS_SQL}),
sides AS (
    SELECT case_key,
           bool_or(CASE WHEN party_type = 'plaintiff' THEN attorney IS NOT NULL AND lower(trim(attorney)) <> 'pro se' END)
               AS any_plaintiff_represented,
           bool_or(CASE WHEN party_type = 'defendant' THEN attorney IS NOT NULL AND lower(trim(attorney)) <> 'pro se' END)
               AS any_defendant_represented
    FROM case_parties GROUP BY case_key),
hearing AS (
    SELECT case_key,
           coalesce(list_bool_or([h.result IN ('Default Judgment', 'Judgment', 'Dismissed No Funds', 'Released',
                                               'Payment Of Garnishment') FOR h IN hearing_information]), false)
               AS closing_hearing
    FROM rec)
SELECT l.case_key, s.any_plaintiff_represented, s.any_defendant_represented,
       (l.judgment IS NOT NULL AND trim(l.judgment) <> '') OR coalesce(h.closing_hearing, false) AS closed
FROM latest l LEFT JOIN sides s USING (case_key) LEFT JOIN hearing h USING (case_key)
"""

# ---------------------------------------------------------------------------------------
# Party name labelling by commercial terms
# ---------------------------------------------------------------------------------------

# Words that mark a party name as a business.
COMMERCIAL_TERMS = (
    "llc", "inc", "pllc", "lp", "ltd", "co", "corp", "corporation", "company", "bank",
    "apartments", "apts", "properties", "property", "management", "holdings", "realty",
    "homes", "rentals", "capital", "financial", "acceptance", "furniture", "collection",
    "recovery", "group", "insurance", "bonding", "credit", "union", "services",
)


def name_words(name: Column | str) -> Column:
    """The maximal runs of letters in a name, lower-cased."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract_all(F.lower(c), F.lit(r"(\p{L}+)"), 1)


def label_parties(parties: DataFrame, terms: Sequence[str] = COMMERCIAL_TERMS) -> DataFrame:
    """Each distinct non-null party name labelled 'entity' if a word of it is a commercial
    term, else 'person'. Names are de-duplicated first (a partial aggregate, which also
    absorbs a hot plaintiff name), then labelled once each."""
    names = parties.where(F.col("party_name").isNotNull()).select("party_name").distinct()
    term_array = F.array(*[F.lit(t) for t in terms])
    return names.select(
        "party_name",
        F.when(F.arrays_overlap(name_words("party_name"), term_array), "entity").otherwise("person").alias("label"),
    )


LABEL_PARTIES_SQL = """
SELECT party_name,
       CASE WHEN list_has_any(regexp_extract_all(lower(party_name), '\\p{L}+'),
            ['llc', 'inc', 'pllc', 'lp', 'ltd', 'co', 'corp', 'corporation', 'company', 'bank',
             'apartments', 'apts', 'properties', 'property', 'management', 'holdings', 'realty',
             'homes', 'rentals', 'capital', 'financial', 'acceptance', 'furniture', 'collection',
             'recovery', 'group', 'insurance', 'bonding', 'credit', 'union', 'services'])
            THEN 'entity' ELSE 'person' END AS label
FROM (SELECT DISTINCT party_name FROM case_parties WHERE party_name IS NOT NULL)
"""

# ---------------------------------------------------------------------------------------
# Approximate distinct defendants
# ---------------------------------------------------------------------------------------


def approx_distinct_defendants(cases: DataFrame, parties: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct defendant names per county and filing year (HyperLogLog++).

    Names are compared lower-cased, trimmed and with inner white space collapsed. The
    sketch is merged map-side, so a hot county costs no more than any other.
    """
    latest = latest_cases(cases, ["county", "date_filed"]).select(
        "case_key", "county", F.year("date_filed").alias("year_filed"))
    defendants = parties.where((F.col("party_type") == "defendant") & F.col("party_name").isNotNull()).select(
        "case_key", F.regexp_replace(F.lower(F.trim("party_name")), r"\s+", " ").alias("name")
    )
    return (
        defendants.join(latest, "case_key", "inner")
        .groupBy("county", "year_filed")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("name", rsd).alias("distinct_defendants"))
    )

# ---------------------------------------------------------------------------------------
# Default-judgment fee dataset
# ---------------------------------------------------------------------------------------


def default_judgment_fees(cases: DataFrame, parties: DataFrame, records: DataFrame, state: str = "VA",
                          year: int = 2022, threshold: float = 0.9) -> DataFrame:
    """Residential default-judgment evictions disposed in ``state`` and ``year`` whose last
    hearing was a default judgment and whose attorney fees are a positive number.

    The case filter runs first on the current rows; parties and records are then
    semi-joined to the qualifying keys before they are rolled up, so only those cases'
    rows are shuffled (adaptive execution broadcasts the key list when it is small).
    """
    wanted = (
        (F.col("state") == state)
        & (F.col("clean_case_type") == "eviction")
        & (F.col("disposition") == "default judgment")
        & (F.year("date_disposed") == year)
    )
    qualifying = latest_cases_matching(
        cases, wanted, ["state", "clean_case_type", "disposition", "date_disposed", "county", "case_number", "date_filed"]
    ).select("case_key", "county", "case_number", "date_filed", "date_disposed")
    keys = qualifying.select("case_key")

    defendants = (
        parties.join(keys, "case_key", "left_semi")
        .where(F.col("party_type") == "defendant")
    )  # whole rows: defendants that differ only in address or attorney are different ones
    arrays = ordered_party_arrays(defendants, keys=("case_key",)).withColumnRenamed("party_names", "defendants")
    residential = defendants.groupBy("case_key").agg(
        F.bool_or(F.col("party_label") == "entity").alias("_any_entity"),
        F.bool_or(F.col("party_label_score") < F.lit(threshold)).alias("_any_uncertain"),
    ).where(~F.coalesce("_any_entity", F.lit(False)) & ~F.coalesce("_any_uncertain", F.lit(False)))

    fees = (
        latest_records(records.join(keys, "case_key", "left_semi"))
        .where(last_hearing_result("hearing_information") == "Default Judgment")
        .select("case_key", parse_money(F.col("judgment_information").getField("attorney_fees")).alias("attorney_fees"))
        .where(F.col("attorney_fees") > 0)
    )
    return (
        qualifying.join(residential.select("case_key"), "case_key")
        .join(arrays, "case_key")
        .join(fees, "case_key")
        .select("case_key", "county", "case_number", "date_filed", "date_disposed", "defendants",
                "party_labels", "party_label_scores", "attorney_fees")
    )


DEFAULT_JUDGMENT_FEES_SQL = f"""
WITH latest AS ({LATEST_CASES_SQL}),
q AS (SELECT * FROM latest WHERE state = 'VA' AND clean_case_type = 'eviction'
      AND disposition = 'default judgment' AND year(date_disposed) = 2022),
d AS (SELECT DISTINCT * FROM case_parties WHERE party_type = 'defendant'),
agg AS (
    SELECT case_key,
           list(party_name ORDER BY ordinality_in_party_type NULLS LAST, party_name NULLS LAST,
                party_label NULLS LAST, party_label_score NULLS LAST) AS defendants,
           list(party_label ORDER BY ordinality_in_party_type NULLS LAST, party_name NULLS LAST,
                party_label NULLS LAST, party_label_score NULLS LAST) AS party_labels,
           list(party_label_score ORDER BY ordinality_in_party_type NULLS LAST, party_name NULLS LAST,
                party_label NULLS LAST, party_label_score NULLS LAST) AS party_label_scores,
           coalesce(bool_or(party_label = 'entity'), false) AS any_entity,
           coalesce(bool_or(party_label_score < 0.9), false) AS any_uncertain
    FROM d GROUP BY case_key),
rec AS ({LATEST_RECORDS_SQL}),
fees AS (
    SELECT case_key, {_parse_money_sql('judgment_information.attorney_fees')} AS attorney_fees
    FROM rec WHERE (hearing_information[-1]).result = 'Default Judgment')
SELECT q.case_key, q.county, q.case_number, q.date_filed, q.date_disposed,
       a.defendants, a.party_labels, a.party_label_scores, f.attorney_fees
FROM q JOIN agg a USING (case_key) JOIN fees f USING (case_key)
WHERE NOT a.any_entity AND NOT a.any_uncertain AND f.attorney_fees > 0
"""

# ---------------------------------------------------------------------------------------
# Status history and debts
# ---------------------------------------------------------------------------------------


def case_status_history(cases: DataFrame) -> DataFrame:
    """Per case, one row for each unbroken run of scrapes with the same disposal date,
    disposition and judgment, with the time span in which that status was the known one.

    Nulls count as equal, and a status that returns after another one is a new run. All
    steps are keyed by case, so the scrapes are shuffled once.
    """
    status = F.struct("date_disposed", "disposition", "judgment")
    scrapes = Window.partitionBy("case_key").orderBy("scraped_at", "scrape_id")
    changed = (F.row_number().over(scrapes) == 1) | ~status.eqNullSafe(F.lag(status).over(scrapes))
    runs = (
        cases.select("case_key", "scraped_at", "scrape_id", status.alias("status"), changed.cast("int").alias("changed"))
        .withColumn("version", F.sum("changed").over(scrapes).cast("int"))
        .groupBy("case_key", "version")
        .agg(F.first("status").alias("status"), F.min("scraped_at").alias("valid_from"), F.count(F.lit(1)).alias("scrapes"))
    )
    next_run = F.lead("valid_from").over(Window.partitionBy("case_key").orderBy("version"))
    return runs.select("case_key", "version", "status.*", "valid_from", next_run.alias("valid_to"), "scrapes")


CASE_STATUS_HISTORY_SQL = """
WITH s AS (
    SELECT *, row_number() OVER w = 1
              OR date_disposed IS DISTINCT FROM lag(date_disposed) OVER w
              OR disposition IS DISTINCT FROM lag(disposition) OVER w
              OR judgment IS DISTINCT FROM lag(judgment) OVER w AS changed
    FROM court_cases WINDOW w AS (PARTITION BY case_key ORDER BY scraped_at, scrape_id)),
v AS (SELECT *, sum(changed::INT) OVER (PARTITION BY case_key ORDER BY scraped_at, scrape_id)::INT AS version FROM s)
SELECT case_key, version, any_value(date_disposed) AS date_disposed, any_value(disposition) AS disposition,
       any_value(judgment) AS judgment, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY case_key ORDER BY version) AS valid_to, count(*) AS scrapes
FROM v GROUP BY case_key, version
"""

DEBT_FIELDS = ("judgment_amount", "court_costs", "attorney_fees")


def eviction_debt_summary(cases: DataFrame, parties: DataFrame, records: DataFrame) -> DataFrame:
    """What people owe after being evicted, per state, county and disposal year.

    The cases are current residential evictions (no defendant is a business or of
    uncertain kind) that the plaintiff won. The debt is the sum of the readable amounts of
    a case's latest record; among equally late records the largest debt counts.
    """
    won = latest_cases(cases, ["state", "county", "clean_case_type", "judgment", "date_disposed"]).where(
        "clean_case_type = 'eviction' and judgment = 'plaintiff' and date_disposed is not null"
    )
    people = classify_cases(parties.join(won.select("case_key"), "case_key", "left_semi")).where(
        "eviction_type = 'non-commercial' and eviction_type_certainty = 'certain'")
    amounts = [parse_money(F.col("judgment_information").getField(f)) for f in DEBT_FIELDS]
    total = sum((F.coalesce(a, F.lit(0.0)) for a in amounts[1:]), F.coalesce(amounts[0], F.lit(0.0)))
    owed = F.when(F.coalesce(*amounts).isNotNull(), total)
    debts = records.select("case_key", "scraped_at", owed.alias("owed")).groupBy("case_key").agg(
        F.max(F.struct("scraped_at", "owed")).getField("owed").alias("owed")
    )
    return (
        won.join(people, "case_key", "left_semi").join(debts, "case_key", "left")
        .groupBy("state", "county", F.year("date_disposed").alias("year_disposed"))
        .agg(
            F.count(F.lit(1)).alias("cases"), F.count("owed").alias("cases_with_amount"), F.sum("owed").alias("total_owed"),
            F.avg("owed").alias("avg_owed"), F.median("owed").alias("median_owed"),
        )
    )


_DEBTS_SQL = " UNION ALL ".join(
    f"SELECT rowid AS r, case_key, scraped_at, {_parse_money_sql(f'judgment_information.{f}')} AS amount FROM numbered"
    for f in DEBT_FIELDS
)

EVICTION_DEBT_SUMMARY_SQL = f"""
WITH numbered AS (SELECT row_number() OVER () AS rowid, * FROM case_records),
debts AS (SELECT case_key, scraped_at, sum(amount) AS owed FROM ({_DEBTS_SQL}) GROUP BY r, case_key, scraped_at),
last_debts AS (
    SELECT case_key, owed FROM debts
    QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY scraped_at DESC, owed DESC NULLS LAST) = 1)
SELECT state, county, year(date_disposed)::INT AS year_disposed, count(*) AS cases, count(owed) AS cases_with_amount,
       sum(owed) AS total_owed, avg(owed) AS avg_owed, median(owed) AS median_owed
FROM ({LATEST_CASES_SQL}) JOIN ({CLASSIFY_CASES_SQL}) USING (case_key) LEFT JOIN last_debts USING (case_key)
WHERE clean_case_type = 'eviction' AND judgment = 'plaintiff' AND date_disposed IS NOT NULL
  AND eviction_type = 'non-commercial' AND eviction_type_certainty = 'certain'
GROUP BY ALL
"""
