"""Benchmark decontamination by winnowing: find training documents that hold passages of
benchmark items.

Of every ``window`` consecutive words, the run of ``GRAM`` words with the smallest hash is
kept as a fingerprint. Two texts that share a window choose the same run in it, so every
shared window shows up as an equal fingerprint, at a fraction of the rows. From the places
of equal fingerprints the hits are extended: the windows around them are compared in full.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm.tables import let, store, with_row_key
from docketlake.sources.tables import read_table

GRAM = 6
#: Everything ASCII that is neither a digit nor a lower-case letter separates words.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null has none."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lower, NOT_WORD), ""), F.array().cast("array<string>"))


def _grams(hashes: Column, window: int) -> Column:
    """The hash of each run of ``GRAM`` words, or of ``window`` if that is shorter."""
    gram = min(GRAM, window)
    every = F.transform(F.sequence(F.lit(1), F.size(hashes) - (gram - 1)), lambda i: F.xxhash64(F.lit(window), F.slice(hashes, i, gram)))
    return F.when(F.size(hashes) >= window, every).otherwise(F.array().cast("array<bigint>"))


def winnow(hashes: Column, window: int) -> Column:
    """The fingerprints of a list of word hashes for shared windows of ``window`` words."""
    gram = min(GRAM, window)
    least = let(_grams(hashes, window), lambda g: F.transform(
        F.sequence(F.lit(1), F.size(g) - (window - gram)), lambda i: F.array_min(F.slice(g, i, window - gram + 1))
    ))
    return F.when(F.size(hashes) >= window, F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))


def _passages(words: Column, starts: Column, window: int) -> Column:
    """The runs of ``window`` words at ``starts`` (from 0) with their places, as text."""
    return F.transform(starts, lambda i: F.struct(
        i.cast("int").alias("place"), F.lit(window).alias("length"), F.array_join(F.slice(words, i + 1, window), " ").alias("passage")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", window: int = 10) -> DataFrame:
    """``key``, ``n_words``, ``hits`` and ``items`` for every document.

    ``hits`` are the spans ``(place, length)`` of words that equal ``window`` consecutive
    words of a benchmark item, or a whole item that is shorter than that. ``items`` are
    the ids of those items as sorted strings. Null texts and texts without words match
    nothing. Items without an id count as hits but are not listed. Every row is a document of
    its own, also one without a key or with a key that others have. An empty table gives an
    empty one, and an empty benchmark no hits.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), word_list(F.col(text)).alias("words")).where("size(words) > 0")
    items = items.withColumn("window", F.least(F.size("words"), F.lit(window)))
    # At most ``window`` numbers: the window lengths that the benchmark calls for.
    lengths = sorted(r[0] for r in items.select("window").distinct().collect())

    def prints(words: Column) -> Column:
        none = F.array().cast("array<bigint>")
        return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.concat(none, *[winnow(h, n) for n in lengths]))

    none = F.array().cast("array<struct<place:int,length:int,passage:string>>")

    def windows(words: Column) -> Column:
        every = lambda w, n: F.when(F.size(w) >= n, F.sequence(F.lit(0), F.size(w) - n)).otherwise(F.array().cast("array<int>"))
        return let(words, lambda w: F.concat(none, *[_passages(w, every(w, n), n) for n in lengths]))

    # Both tables are written first: their known size lets Spark choose the join.
    passages = items.select("item", "window", F.explode(windows(F.col("words"))).alias("w")).where("w.length = window")
    passages = store(passages.groupBy("w.passage").agg(F.collect_set("item").alias("items")), "benchmark-passages")
    marks = store(items.select(F.explode(prints(F.col("words"))).alias("mark")).distinct(), "benchmark-fingerprints")

    texts = with_row_key(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text")
    suspects = texts.select("row_key", F.explode(prints(word_list(F.col("text")))).alias("mark")).join(marks, "mark").select("row_key").distinct()
    suspects = store(texts.join(suspects, "row_key").select("row_key", word_list(F.col("text")).alias("words")), "suspect-documents")

    # Hits are extended from the places of shared fingerprints: a shared window holds one.
    def placed(hashes: Column, n: int) -> Column:
        return F.transform(_grams(hashes, n), lambda mark, i: F.struct(i.alias("at"), F.lit(n).alias("length"), mark.alias("mark")))

    def grams(words: Column) -> Column:
        none = F.array().cast("array<struct<at:int,length:int,mark:bigint>>")
        return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.concat(none, *[placed(h, n) for n in lengths]))

    places = (
        suspects.select("row_key", F.explode(grams(F.col("words"))).alias("g")).select("row_key", "g.*").join(marks, "mark", "left_semi")
        .groupBy("row_key").agg(F.collect_set(F.struct("at", "length")).alias("places")))

    def around(words: Column, n: int) -> Column:
        mine = F.filter("places", lambda p: p["length"] == n)
        starts = F.transform(mine, lambda p: F.sequence(p["at"] - (n - min(GRAM, n)), p["at"]))
        return F.filter(F.array_distinct(F.flatten(starts)), lambda i: (i >= 0) & (i <= F.size(words) - n))

    found = (
        suspects.join(places, "row_key")
        .select("row_key", F.explode(F.concat(none, *[_passages(F.col("words"), around(F.col("words"), n), n) for n in lengths])).alias("w"))
        .select("row_key", "w.*").join(passages, "passage")
        .groupBy("row_key").agg(F.collect_set(F.struct("place", "length")).alias("hits"), F.collect_list("items").alias("items"))
    )
    sizes = texts.select("row_key", "key", F.size(word_list(F.col("text"))).cast("bigint").alias("n_words"))
    return sizes.join(found, "row_key", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("hits", F.array().cast("array<struct<place:int,length:int>>")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.coalesce("items", F.array().cast("array<array<string>>"))))).alias("items"),
    )


def hit_words(hits: Column) -> Column:
    """How many words lie in one of the spans."""
    places = F.flatten(F.transform(hits, lambda h: F.sequence(h["place"], h["place"] + h["length"] - 1)))
    return F.size(F.array_distinct(places)).cast("bigint")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it lies in passages of benchmark items."""
    return describe_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def describe_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts and a digest of the contamination of each of ``docs``."""
    found = find_contamination(docs, benchmark).withColumn("n_hit", hit_words(F.col("hits")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
