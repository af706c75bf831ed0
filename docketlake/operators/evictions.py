"""Evictions as people meet them: who needs help, who files again and again, how hearings end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.names import normalize_name, rewrite_tokens
from docketlake.operators.addresses import assemble_street, match_city, split_addresses
from docketlake.operators.cases import LATEST_CASES_SQL, latest_cases

OUTREACH_ORDER = ("court_state", "county", "case_key", "party_name", "party_address")


def latest_evictions(cases: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current rows of the cases that are evictions."""
    return latest_cases(cases, [*columns, "clean_case_type"]).where("clean_case_type = 'eviction'")


def outreach_lists(cases: DataFrame, parties: DataFrame, places: DataFrame) -> DataFrame:
    """The people of each eviction that a landlord won, under the first weekly run that knows it.

    A run on a Monday knows scrapes up to the end of the Thursday before. The first scrape
    that shows the eviction decides, so later ones never move a case. Each distinct address
    is taken apart once.
    """
    won = cases.where("clean_case_type = 'eviction' and judgment = 'plaintiff'")
    first = won.groupBy("case_key").agg(F.min_by(F.struct("state", "county", "scraped_at"), F.struct("scraped_at", "scrape_id")).alias("s"))
    evictions = first.select(
        F.next_day(F.date_add(F.to_date("s.scraped_at"), 3), "MON").alias("run_date"),
        F.col("s.state").alias("court_state"), "s.county", "case_key")
    people = parties.where((F.col("party_type") == "defendant") & ~F.col("party_label").eqNullSafe("entity")).select(
        "case_key", "party_name", "party_address").distinct()
    listed = evictions.join(people, "case_key")
    known = listed.where("party_address is not null").select(F.col("party_address").alias("addr_id"), F.col("party_address").alias("address")).distinct()
    split = split_addresses(known)
    lines = split.join(match_city(split, places), "addr_id").select(
        F.col("addr_id").alias("party_address"), assemble_street("street_tokens").alias("street"), "city", "state", "zip")
    return listed.join(lines, "party_address", "left").select(
        "run_date", "court_state", "county", "case_key", "party_name", "party_address", "street", "city", "state", "zip")


def party_key(name: Column | str) -> Column:
    """Words of a party's matching name in order of their characters, so word order, case,
    digits and most punctuation don't matter. Empty for a name without words."""
    words = F.filter(F.split(rewrite_tokens(normalize_name(name)), " "), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")


def repeat_filings(cases: DataFrame, parties: DataFrame) -> DataFrame:
    """Landlords and tenants who meet in at least two current evictions of one county.

    Cases of a pair are first counted by day, so even a pair with very many cases brings no
    more rows together than there are days.
    """
    evictions = latest_evictions(cases, ["state", "county", "date_filed", "judgment"])
    named = parties.select("case_key", "party_type", party_key("party_name").alias("key")).where("key <> ''").distinct()
    side = lambda kind, name: named.where(F.col("party_type") == kind).select("case_key", F.col("key").alias(name))
    pair = ["state", "county", "landlord", "tenant"]
    days = (
        evictions.join(side("plaintiff", "landlord"), "case_key").join(side("defendant", "tenant"), "case_key")
        .groupBy(*pair, "date_filed").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("judgment") == "plaintiff").alias("won")))
    dates = F.array_sort(F.collect_list("date_filed"))
    gaps = F.transform(F.slice("dates", 2, F.size("dates")), lambda d, i: F.date_diff(d, F.get("dates", i)))
    return (
        days.groupBy(*pair).agg(F.sum("n").alias("filings"), F.max("n").alias("same_day"), dates.alias("dates"), F.sum("won").alias("won"))
        .where("filings > 1")
        .select(*pair, "filings", F.get("dates", F.lit(0)).alias("first_filed"), F.element_at("dates", -1).alias("last_filed"),
                F.when(F.col("same_day") > 1, 0).otherwise(F.array_min(gaps)).alias("shortest_gap"), "won"))


def hearing_summary(cases: DataFrame, records: DataFrame) -> DataFrame:
    """Per county and filing year of current evictions: how many were heard, after how many
    days, and how many tenants lost by default on the first day of hearings.

    A case's hearings are those of its latest records. Hearings without a real date don't count.
    """
    evictions = latest_evictions(cases, ["state", "county", "date_filed"])
    none = F.array().cast("array<struct<hearing_date: string, result: string>>")
    pairs = F.transform("hearing_information", lambda h: F.struct(h["hearing_date"].alias("hearing_date"), h["result"].alias("result")))
    latest = (
        records.join(evictions, "case_key", "left_semi")
        .groupBy("case_key", "scraped_at").agg(F.flatten(F.collect_set(F.coalesce(pairs, none))).alias("pairs"))
        .groupBy("case_key").agg(F.max_by("pairs", "scraped_at").alias("pairs")))
    day = lambda h: F.when(h["hearing_date"].rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.to_date(F.try_to_timestamp(h["hearing_date"], F.lit("MM/dd/yyyy"))))
    dated = F.filter(F.transform(F.array_distinct("pairs"), lambda h: F.struct(day(h).alias("day"), h["result"].alias("result"))), lambda h: h["day"].isNotNull())
    heard = latest.select("case_key", dated.alias("hearings")).where(F.size("hearings") > 0).withColumn("first_day", F.array_min("hearings")["day"])
    lost = F.exists("hearings", lambda h: (h["day"] == F.col("first_day")) & (h["result"] == "Default Judgment"))
    return (
        evictions.join(heard.select("case_key", F.size("hearings").alias("n"), "first_day", lost.alias("lost")), "case_key", "left")
        .groupBy("state", "county", F.year("date_filed").alias("year_filed"))
        .agg(F.count(F.lit(1)).alias("cases"), F.count("n").alias("heard_cases"), F.coalesce(F.sum("n"), F.lit(0)).alias("hearings"),
             F.median(F.date_diff("first_day", "date_filed")).alias("median_days"), F.count_if("lost").alias("first_defaults"))
        .withColumn("default_rate", F.when(F.col("heard_cases") > 0, 100 * F.col("first_defaults") / F.col("heard_cases"))))


HEARING_SUMMARY_SQL = f"""
WITH e AS (SELECT * FROM ({LATEST_CASES_SQL}) WHERE clean_case_type = 'eviction'),
r AS (SELECT * FROM case_records QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY case_key)),
h AS (
    SELECT DISTINCT case_key, x.hearing_date AS text, x.result AS result, try_strptime(x.hearing_date, '%m/%d/%Y')::DATE AS day
    FROM (SELECT case_key, unnest(hearing_information) AS x FROM r)
    WHERE regexp_full_match(x.hearing_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND day IS NOT NULL),
f AS (
    SELECT case_key, count(*) AS n, min(day) AS first_day,
           coalesce(bool_or(result = 'Default Judgment') FILTER (WHERE day = first_of_case), false) AS lost
    FROM (SELECT *, min(day) OVER (PARTITION BY case_key) AS first_of_case FROM h) GROUP BY case_key)
SELECT state, county, year(date_filed)::INT AS year_filed, count(*) AS cases, count(n) AS heard_cases,
       coalesce(sum(n), 0)::BIGINT AS hearings, median(first_day - date_filed)::DOUBLE AS median_days,
       count(*) FILTER (WHERE lost) AS first_defaults,
       CASE WHEN count(n) > 0 THEN 100.0 * count(*) FILTER (WHERE lost) / count(n) END AS default_rate
FROM e LEFT JOIN f USING (case_key) GROUP BY ALL
"""
