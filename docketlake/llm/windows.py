"""Hashes of sliding windows, and rows that tell which of them several documents share."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))
    up, down = np.full(size, base), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``size`` of each at least."""
    return _powers(1 << max(16, (size - 1).bit_length()))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive 64-bit ``values``."""
    n = len(values)
    if n < width:
        return np.zeros(0, np.uint64)
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    h = (sums[width:] - sums[:-width]) * down[: n - width + 1]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def covered(starts: np.ndarray, lengths: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in one of the spans."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def first_in_batch(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether it is the first of its key by ``ids``, and the smallest id of
    its key."""
    order = np.lexsort((ids, keys))
    sorted_keys = keys[order]
    new = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]) if len(keys) else np.zeros(0, bool)
    group = np.cumsum(new) - 1
    first, least = np.zeros(len(keys), bool), np.zeros(len(keys), ids.dtype)
    first[order[new]] = True
    least[order] = ids[order[new]][group]
    return first, least


def spread_keys(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A key of its own for each row that needs no answer, so that such rows spread evenly."""
    return keys ^ (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)


def shared_keys(docs: DataFrame, keys_of: Callable[[str], np.ndarray], many: int | None = None,
                others: DataFrame | None = None) -> DataFrame:
    """``(id, keys)``: those of a document's keys that other documents have as well.

    Of each key only the lower 32 bits are returned: enough to find it again in its
    document with ``holds``, at half the size.

    ``docs`` has the columns ``id`` and ``text``, without nulls. A key that several
    documents of a batch have is known to be shared there; only the first of them asks
    the other batches. So a key in a third of all documents still meets in few rows.

    With ``many`` there is a column ``common`` too: ``(ask, places)`` of keys that ``keys_of``
    gives more than ``many`` times in all. Each stands with one document of a batch at least.
    ``others``, with one row ``(ask, places)`` a key, are keys known from elsewhere.
    """
    names = ["ask", "key", "id", "shared", "places"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(keys_of(text.as_py()), return_counts=many is not None) for text in batch.column("text")]
            found, counts = zip(*found) if many is not None and found else (found, [])
            keys = np.concatenate([np.zeros(0, np.uint64), *found])
            owners = np.repeat(batch.column("id").to_numpy(), [len(f) for f in found])
            first, _ = first_in_batch(keys, owners)
            ask = np.where(first, keys, spread_keys(keys, owners))
            shared = np.isin(keys, keys[~first])
            columns = [ask.view(np.int64), _low(keys).view(np.int32), owners, shared]
            if many is not None:
                columns.append(_batch_places(keys, np.concatenate([np.zeros(0, np.int64), *counts]), first))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names[: len(columns)])

    schema = "ask bigint, key int, id bigint, shared boolean" + (", places bigint" if many is not None else "")
    rows = docs.select("id", "text").mapInArrow(run, schema)
    if others is not None:
        rows = rows.unionByName(others.withColumn("shared", F.lit(False)), allowMissingColumns=True)
    meeting = Window.partitionBy("ask")
    columns = [F.collect_list("key").alias("keys")]
    if many is not None:
        rows = rows.withColumn("places", F.sum("places").over(meeting))
        columns.append(F.collect_list(F.when(F.col("places") > many, F.struct("ask", "places"))).alias("common"))
    return rows.withColumn("n", F.count(F.lit(1)).over(meeting)).where("id is not null and (shared or n > 1)").groupBy("id").agg(*columns)


def _batch_places(keys: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``counts`` over each key's rows at its first row, and 0 at the others."""
    out = np.where(first, counts, 0)
    at = np.flatnonzero(first)
    at = at[np.argsort(keys[at])]
    np.add.at(out, at[np.searchsorted(keys[at], keys[~first])], counts[~first])
    return out


def _low(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32)


def holds(shared: pa.ListScalar, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are among those that ``shared_keys`` returned."""
    return np.isin(_low(keys), shared.values.to_numpy().view(np.uint32))
