"""SimHash near-duplicates found through deletion-variant signatures.

Fingerprints that differ in at most ``d`` bits are cut into ``(d + 2) // 2`` segments. Then
one segment differs in one bit at most. Each fingerprint is indexed under every variant of
its segments that leaves one bit open: two such segments share the variant that leaves
the differing bit open. Sharing a variant is an equality, so the candidates come from an
ordinary shuffle, and the full fingerprints are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from docketlake.llm.tables import store
from docketlake.sources.tables import read_table

_BITS = 64
_BLOCK = 1 << 16
_SMALL_BUCKET = 16
#: A fingerprint is common if it has more than one in so many rows; there are fewer such than this.
_COMMON_SHARE = 1000


def fingerprint(text: str, shingle: int = 4) -> int:
    """Unsigned 64-bit SimHash over the hashes of all word shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    total, set_bits = len(last), np.zeros(_BITS, np.int64)
    for a in range(0, total, _BLOCK):
        part = [xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts[a:].tolist(), last[a : a + _BLOCK])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """Replace the text of each row by ``simhash``, a signed 64-bit integer. A text without
    words, or a null, has fingerprint 0."""
    kept = [c for c in df.columns if c not in (text, "simhash")]
    schema = StructType([*df.select(kept).schema.fields, StructField("simhash", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column(text)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(found.view(np.int64))], [*kept, "simhash"]
            )

    return df.mapInArrow(run, schema)


def _spanning_links(values: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what is connected within ``distance`` bits, fewer than the values.

    Each value is compared only with those not reached yet, so a dense bucket, where most
    are reached at once, takes few comparisons.
    """
    left, right = [], []
    while len(values):
        queue, values = [values[0]], values[1:]
        while queue and len(values):
            one = queue.pop()
            near = np.bitwise_count(values ^ one) <= distance
            if near.any():
                found, values = values[near], values[~near]
                left.append(np.full(len(found), one))
                right.append(found)
                queue.extend(found)
    return left, right


def _bucket_links(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``keys``."""
    edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
    sizes = np.diff(edges)
    left, right = [], []
    for a, n in zip(edges[:-1][sizes > _SMALL_BUCKET], sizes[sizes > _SMALL_BUCKET]):
        more = _spanning_links(values[a : a + n], distance)
        left += more[0]
        right += more[1]
    at = np.flatnonzero(np.repeat(sizes <= _SMALL_BUCKET, sizes))
    for step in range(1, _SMALL_BUCKET):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= distance]
        left.append(values[near])
        right.append(values[near + step])
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` holds each fingerprint once, so copies of a text never meet here. Within
    a variant's bucket only spanning links are kept, not all pairs.
    """
    count = (distance + 2) // 2
    bounds = [_BITS * i // count for i in range(count + 1)]
    variants = []
    for low, high in zip(bounds, bounds[1:]):
        mask = (1 << high) - (1 << low)
        for bit in range(low, high):
            rest = mask & ~(1 << bit)
            variants.append((bit, low, rest - (1 << _BITS) if rest >> 63 else rest))
    table = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(s).alias("low"), F.lit(m).cast("bigint").alias("mask")) for b, s, m in variants])
    segment = F.call_function("shiftrightunsigned", F.col("simhash").bitwiseAND(F.col("v.mask")), F.col("v.low"))
    rows = distinct.select("simhash", F.explode(table).alias("v")).select(
        F.xxhash64(F.col("v.bit"), segment).alias("variant"), "simhash"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last bucket may go on
            if whole:
                yield links(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield links(keys, values)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = _bucket_links(keys, values, distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    sorted_rows = rows.repartition("variant").sortWithinPartitions("variant")
    return sorted_rows.mapInArrow(run, "a bigint, b bigint").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``: the smallest node it is linked to.

    In each round every node points its larger neighbours, then its smaller ones, to the
    smallest node it knows of. The links end as one star per component, after a number
    of rounds that grows with the logarithm of its size. Each round is written to shared
    storage; only its count of changes comes to the driver.
    """
    stars = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("s"))
        after = store(small.select(F.col("s.a").alias("a"), F.col("s.m").alias("b")).where("a <> b").distinct(), "links")
        # Stars are done when no node that is pointed to points on, and none points twice.
        pointing = after.groupBy(F.col("a").alias("b")).agg(F.count(F.lit(1)).alias("n"))
        if pointing.where("n > 1").isEmpty() and after.join(pointing, "b", "left_semi").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        stars = after


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``key``, ``simhash`` and ``component_id`` for every row of ``df``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked; a component's
    id is its smallest key. Rows with equal fingerprints, so all texts without words and
    nulls too, belong together. Rows without a key link others like any row but never name a
    component; one of such rows alone has no id. Repeated rows are rows of their own, and an
    empty table gives an empty one.
    """
    prints = store(fingerprints(df.select(key, text), text, shingle), "fingerprints")
    groups = prints.groupBy("simhash").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("n"))
    # Components are found over the fingerprints, so rows without a key link others too.
    roots = connected_components(fingerprint_links(groups.select("simhash"), distance))
    grouped = groups.join(roots, groups["simhash"] == roots["node"], "left").select(
        "simhash", "first", "n", F.coalesce("root", "simhash").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = store(grouped.join(named, "root").select("simhash", "component_id", "n"), "components")
    # Rows of common fingerprints stay where they are; only the others are shuffled.
    common = F.broadcast(ids.where(F.col("n") * _COMMON_SHARE > prints.count()).drop("n"))
    rare = prints.join(common, "simhash", "left_anti").join(ids.drop("n"), "simhash")
    return prints.join(common, "simhash").unionByName(rare).select(key, "simhash", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
