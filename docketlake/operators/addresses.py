"""Free-text addresses to geocoder-ready rows: street, city, state, ZIP, numbered in batches.

Tokens, the state and ZIP are JVM-side array expressions. The city is the longest
trailing run of words found inside a known city name of the address's state. All parts of
the known names are indexed, so every trailing run finds its city by an equality join, and
the longest hit per address wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.operators.ordering import global_rank

# Token pattern: '#' and '&' stand alone; other tokens run up to white space, ',' or ';'.
TOKEN_PATTERN = r"(?U)([#&]|[^\s,;#&]+)"


def address_tokens(address: Column | str) -> Column:
    c = F.col(address) if isinstance(address, str) else address
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 1)


def split_addresses(addresses: DataFrame) -> DataFrame:
    """``(addr_id, rest, state, zip)``: the last token is the ZIP, the one before the state,
    the others the rest. Fewer than three tokens give blanks and an empty rest."""
    tokens = address_tokens("address")
    n = F.size("tokens")
    return (
        addresses.where(F.col("address").isNotNull())
        .select("addr_id", tokens.alias("tokens"))
        .select(
            "addr_id",
            F.when(n >= 3, F.slice("tokens", 1, n - 2)).otherwise(F.array().cast("array<string>")).alias("rest"),
            F.when(n >= 3, F.element_at("tokens", -2)).otherwise(F.lit("")).alias("state"),
            F.when(n >= 3, F.element_at("tokens", -1)).otherwise(F.lit("")).alias("zip"),
        )
    )


def name_parts(name: Column) -> Column:
    """Every distinct part of a name, of all lengths: about half its length squared."""
    n = F.length(name)
    from_each = F.transform(F.sequence(F.lit(1), n), lambda i: F.transform(F.sequence(F.lit(1), n - i + 1), lambda k: F.substring(name, i, k)))
    return F.when(n > 0, F.array_distinct(F.flatten(from_each))).otherwise(F.array().cast("array<string>"))


def match_city(split: DataFrame, places: DataFrame) -> DataFrame:
    """``(addr_id, city, street_tokens)`` per split address.

    For a known state the city is the longest trailing run of ``rest`` (joined by single
    spaces, brackets removed) that, lower-cased, occurs inside a city of that state; ''
    when none does. For an unknown state it is the last token of ``rest``. The street
    tokens are the tokens before the city's.
    """
    states = places.select(F.col("state").alias("_known")).distinct()
    base = split.join(states, split["state"] == F.col("_known"), "left").withColumn(
        "known", F.col("_known").isNotNull()).drop("_known")
    n = F.size("rest")
    suffixes = (
        base.where(F.col("known") & (n > 0))
        .select("addr_id", "state", "rest", F.explode(F.sequence(F.lit(1), n)).alias("k"))
        .withColumn("suffix", F.translate(F.array_join(F.slice("rest", -F.col("k"), F.col("k")), " "), "()", ""))
        .where(F.length("suffix") > 0)
    )
    parts = places.select(F.col("state").alias("_state"), F.explode(name_parts(F.col("city"))).alias("_part")).distinct()
    hits = suffixes.join(parts, (F.col("state") == F.col("_state")) & (F.lower("suffix") == F.col("_part")), "left_semi")
    best = hits.groupBy("addr_id").agg(F.max_by("suffix", "k").alias("hit_city"), F.max("k").alias("hit_k"))
    joined = base.join(best, "addr_id", "left")
    city_k = F.when(F.col("known"), F.coalesce("hit_k", F.lit(0))).otherwise(F.least(n, F.lit(1)))
    city = F.when(F.col("known"), F.coalesce("hit_city", F.lit(""))).otherwise(
        F.coalesce(F.element_at(F.when(n > 0, F.col("rest")), -1), F.lit(""))
    )
    return joined.select(
        "addr_id", city.alias("city"),
        F.slice("rest", 1, n - city_k).alias("street_tokens"),
    )


def assemble_street(tokens: Column | str, number: str = "first") -> Column:
    """House number plus street words from the tokens before the city.

    Scanning in order: an all-digit token sets the number (the first one, or with
    ``number='last'`` each one replaces it), a token holding a letter extends the name,
    any other token stops the scan. Blank unless both a number and a name exist.
    """
    if number not in ("first", "last"):
        raise ValueError("number must be 'first' or 'last'")
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    start = F.struct(
        F.lit(None).cast("string").alias("num"), F.array().cast("array<string>").alias("words"), F.lit(False).alias("stop")
    )

    def step(acc, tok):
        digits = tok.rlike(r"^[0-9]+$")
        letter = tok.rlike(r"\p{L}")
        keep_num = acc["num"] if number == "first" else F.lit(None).cast("string")
        new_num = F.coalesce(keep_num, tok) if number == "first" else tok
        return F.when(acc["stop"], acc).otherwise(
            F.when(digits, F.struct(new_num.alias("num"), acc["words"].alias("words"), F.lit(False).alias("stop")))
            .when(letter, F.struct(acc["num"].alias("num"), F.concat(acc["words"], F.array(tok)).alias("words"),
                                   F.lit(False).alias("stop")))
            .otherwise(F.struct(acc["num"].alias("num"), acc["words"].alias("words"), F.lit(True).alias("stop")))
        )

    done = F.aggregate(t, start, step)
    return F.when(done["num"].isNotNull() & (F.size(done["words"]) > 0),
                  F.concat_ws(" ", done["num"], F.array_join(done["words"], " "))).otherwise(F.lit(""))


def geocoder_rows(addresses: DataFrame, places: DataFrame, batch_size: int = 1000, number: str = "first") -> DataFrame:
    """``(id, addr_id, street, city, state, zip, batch)`` for every address with text.

    ``id`` numbers rows from 0 in ascending ``addr_id`` (a distributed rank, no single
    task); ``batch`` is ``id // batch_size``.
    """
    split = split_addresses(addresses)
    cities = match_city(split, places)
    rows = split.join(cities, "addr_id").select(
        "addr_id", assemble_street("street_tokens", number).alias("street"), "city", "state", "zip"
    )
    ranked = global_rank(rows, ["addr_id"], "_rank")
    return ranked.select(
        (F.col("_rank") - 1).alias("id"), "addr_id", "street", "city", "state", "zip",
        F.floor((F.col("_rank") - 1) / F.lit(batch_size)).cast("int").alias("batch"),
    )


def write_geocoder_batches(rows: DataFrame, folder: str, replace: bool = False) -> str:
    """Each batch as headerless CSV of ``id, street, city, state, zip`` under ``batch=<n>/``.

    An existing ``folder`` is an error unless ``replace`` is set.
    """
    (rows.repartition("batch").sortWithinPartitions("id")
     .select("id", "street", "city", "state", "zip", "batch")
     .write.mode("overwrite" if replace else "errorifexists").partitionBy("batch").option("header", "false").option("emptyValue", "")
     .csv(folder))
    return folder


SPLIT_ADDRESSES_SQL = r"""
WITH t AS (SELECT addr_id, regexp_extract_all(address, '([#&]|[^\s,;#&]+)', 1) AS tokens
           FROM raw_addresses WHERE address IS NOT NULL)
SELECT addr_id,
       CASE WHEN len(tokens) >= 3 THEN tokens[1:len(tokens) - 2] ELSE []::VARCHAR[] END AS rest,
       CASE WHEN len(tokens) >= 3 THEN tokens[len(tokens) - 1] ELSE '' END AS state,
       CASE WHEN len(tokens) >= 3 THEN tokens[len(tokens)] ELSE '' END AS zip
FROM t
"""

MATCH_CITY_SQL = f"""
WITH s AS ({SPLIT_ADDRESSES_SQL}),
known AS (SELECT DISTINCT state FROM place_names),
sfx AS (
    SELECT s.addr_id, s.state, k,
           replace(replace(array_to_string(s.rest[len(s.rest) - k + 1:], ' '), '(', ''), ')', '') AS suffix
    FROM s JOIN known USING (state), range(1, len(s.rest) + 1) r(k)),
hit AS (
    SELECT addr_id, max(k) AS k, arg_max(suffix, k) AS city FROM sfx
    WHERE length(suffix) > 0 AND EXISTS (SELECT 1 FROM place_names p WHERE p.state = sfx.state AND contains(p.city, lower(sfx.suffix)))
    GROUP BY addr_id)
SELECT s.addr_id,
       CASE WHEN s.state IN (SELECT state FROM known) THEN coalesce(h.city, '')
            WHEN len(s.rest) > 0 THEN s.rest[len(s.rest)] ELSE '' END AS city,
       CASE WHEN s.state IN (SELECT state FROM known) THEN s.rest[1:len(s.rest) - coalesce(h.k, 0)]
            WHEN len(s.rest) > 0 THEN s.rest[1:len(s.rest) - 1] ELSE []::VARCHAR[] END AS street_tokens
FROM s LEFT JOIN hit h USING (addr_id)
"""
