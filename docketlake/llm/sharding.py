"""Hilbert-curve sharding: rows that are close in several metadata columns at once share a
shard, so a filter on any of the columns can skip most files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from docketlake.llm.tables import let, number_rows
from docketlake.sources.tables import read_table


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a point given by non-negative integer ``cells``.

    The point's coordinates are first turned into the transposed index, from the highest
    bit down: where a coordinate has the bit, the lower bits of the first coordinate are
    inverted, otherwise they are swapped between the two. Gray decoding and interleaving
    of the bits then give the index.
    """
    n = len(cells)

    def undo(x: Column, step: Column) -> Column:
        q = F.call_function("shiftleft", F.lit(1), F.lit(bits - 1) - F.floor(step / n).cast("int"))
        k = (step % n).cast("int")
        first, other = F.get(x, F.lit(0)), F.get(x, k)
        low = q - 1
        swap = F.when(other.bitwiseAND(q) != 0, F.lit(0)).otherwise(first.bitwiseXOR(other).bitwiseAND(low))
        flip = F.when(other.bitwiseAND(q) != 0, low).otherwise(swap)
        return F.transform(
            x, lambda v, i: v.bitwiseXOR(F.when(i == 0, flip).when(i == k, swap).otherwise(F.lit(0)))
        )

    point = F.array(*[c.cast("int") for c in cells])
    steps = F.array(*[F.lit(i) for i in range((bits - 1) * n)]) if bits > 1 else F.array().cast("array<int>")
    places = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(b).alias("b")) for b in range(bits - 1, -1, -1) for i in range(n)])

    def gray_decode(x: Column) -> Column:
        return F.transform(x, lambda _, i: F.aggregate(F.slice(x, 1, i + 1), F.lit(0), lambda a, v: a.bitwiseXOR(v)))

    def interleave(x: Column) -> Column:
        # The bits of the last coordinate invert everything below them.
        last, below = F.get(x, F.lit(n - 1)), F.lit(0)
        for b in range(1, bits):
            below = below.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
        return let(below, lambda low: F.aggregate(
            places, F.lit(0).cast("bigint"),
            lambda a, p: a * 2 + F.call_function("shiftright", F.get(x, p["i"]).bitwiseXOR(low), p["b"])
            .bitwiseAND(F.lit(1)).cast("bigint"),
        ))

    return let(F.aggregate(steps, point, undo), lambda x: let(gray_decode(x), interleave))


def dimension_cells(df: DataFrame, dimensions: Sequence[str], bits: int) -> dict[str, Column]:
    """A cell number from 0 to ``2**bits - 1`` for each dimension.

    Numbers are cut at their approximate quantiles, so cells hold like shares of the
    rows; other values are spread by their hash. Nulls lie in cell 0.
    """
    count = 1 << bits
    numbers = [d for d in dimensions if isinstance(df.schema[d].dataType, NumericType)]
    cuts = {}
    if numbers:
        shares = [i / count for i in range(1, count)]
        row = df.agg(*[F.percentile_approx(d, shares, 10_000).alias(f"q{i}") for i, d in enumerate(numbers)]).first()
        cuts = {d: sorted(set(row[i] or ())) for i, d in enumerate(numbers)}
    cells = {}
    for d in dimensions:
        if d in cuts:
            bounds = F.array(*[F.lit(v) for v in cuts[d]]) if cuts[d] else F.array(F.lit(None).cast("double"))
            value = F.col(d)
            cell = F.aggregate(bounds, F.lit(0), lambda n, b: n + F.when(b < value, 1).otherwise(0))
        else:
            cell = F.when(F.col(d).isNotNull(), F.pmod(F.xxhash64(F.col(d).cast("string")), F.lit(count))).otherwise(0)
        cells[d] = F.coalesce(cell.cast("int"), F.lit(0))
    return cells


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], key: str, shards: int, bits: int = 6) -> DataFrame:
    """Cut ``df``, ordered along a Hilbert curve over ``dimensions``, into ``shards`` runs.

    Adds ``cell_<dimension>``, ``curve`` (the curve position), ``shard`` and ``slot`` (the
    place in the shard, from 0). Shard sizes differ by one row at most. ``key`` orders
    rows of one cell; rows that tie in it too stand in any order. An empty table gives
    an empty table; nulls are sorted as cell 0 and nothing is dropped. Input columns of
    the added names are replaced.
    """
    cells = dimension_cells(df, dimensions, bits)
    tagged = df.withColumns({f"cell_{d}": c for d, c in cells.items()})
    tagged = tagged.withColumn("curve", hilbert_index([F.col(f"cell_{d}") for d in dimensions], bits))
    placed = number_rows(tagged.drop("position", "n_rows", "shard", "slot"), ["curve", key])
    return (
        placed.withColumn("shard", F.expr(f"int(position * {shards} div n_rows)"))
        .withColumn("slot", F.expr(f"position - (shard * n_rows + {shards - 1}) div {shards}"))
        .drop("position", "n_rows")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows as one folder per shard, each file a run along the curve.

    Files carry the cell columns, whose minimum and maximum let a reader skip files for
    a filter on any dimension. A large shard is spread over several files.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Place every document in one of 24 shards by source, language and length."""
    text = F.col("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("bigint").alias("text_crc32"),
    )
    placed = hilbert_shards(docs, ["source", "lang", "size"], "doc_id", shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve", "cell_source", "cell_lang", "cell_size",
    )
