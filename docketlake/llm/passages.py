"""Repeated passages of words, found by level-wise doubling.

Counting every window of the wanted length would shuffle the whole corpus. Instead windows
of a short length are counted first, and only where one of those is shared between
documents are the windows of twice that length looked at, and so on until no window is
shared any more. A window can only repeat if every shorter one inside it does, so nothing is
lost. The level of the wanted length tells which words to remove; the levels beyond it tell
boilerplate from copies of whole documents.

At the short level one short window stands for each long one: the one with the smallest
hash inside it. Equal long windows choose alike, and neighbours mostly choose the same.

Windows that a batch of documents shares are settled inside the batch, and only the first
document of a batch asks the others. So a passage in a third of all documents puts few
rows on its key.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketlake.llm.tables import store
from docketlake.llm.windows import covered, first_in_batch, holds, shared_keys, sliding_min, spread_keys, window_hashes
from docketlake.sources.tables import read_table


def _word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _stands(words: np.ndarray, width: int, longest: int) -> np.ndarray:
    """For each window of ``longest`` words, the window of ``width`` words that stands for it."""
    return sliding_min(window_hashes(words, width), longest - width + 1) if len(words) >= longest else words[:0]


def _places(words: np.ndarray, row: dict[str, pa.Scalar], width: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window of ``longest`` words may be shared, and the shorter window there."""
    if "keys" in row:
        stands = _stands(words, width, longest)
        at = np.flatnonzero(holds(row["keys"], stands))
        return at, stands[at]
    shared = np.concatenate([row[c].values.to_numpy() for c in ("places", "firsts")])
    at = np.sort(shared[np.isin(shared + width, shared)])
    return at, window_hashes(words, width)[at]


def _extended(docs: DataFrame, shorter: DataFrame, width: int, longest: int) -> DataFrame:
    """Per document, the ``places`` where a window of ``longest`` words starts that begins in a
    document with a smaller id too, and ``firsts``, where one starts that only later
    documents have.

    ``shorter`` holds the windows of ``width`` words that documents share: those that stand
    for longer ones, as ``keys``, or all of them, as an earlier result of this function. Only
    windows made of these are hashed."""
    given = [c for c in shorter.columns if c != "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, halves, places, owners = ([np.zeros(0, t)] for t in (np.uint64, np.uint64, np.int64, np.int64))
            for i, number in enumerate(batch.column("id").to_numpy()):
                words = _word_hashes(batch.column("text")[i].as_py())
                at, half = _places(words, {c: batch.column(c)[i] for c in given}, width, longest)
                keys.append(window_hashes(words, longest)[at])
                halves.append(half)
                places.append(at)
                owners.append(np.full(len(at), number))
            keys, halves, places, owners = map(np.concatenate, (keys, halves, places, owners))
            _, least = first_in_batch(keys, owners)
            known = least < owners
            shared = np.isin(keys, keys[known])
            # Places that need no answer travel in one row a document; so do those of one window.
            ask = np.where(known, spread_keys(np.zeros_like(keys), owners), keys)
            halves = np.where(known, np.uint64(0), halves)
            order = np.lexsort((places, owners, halves, ask))
            new = np.ones(len(order), bool)
            new[1:] = np.any([np.diff(c[order]) != 0 for c in (ask, halves, owners)], axis=0)
            starts = np.flatnonzero(new)
            rows = order[starts]
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), pa.array(places[order]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ask[rows].view(np.int64)), pa.array(halves[rows].view(np.int64)), pa.array(owners[rows]), lists,
                 pa.array(known[rows]), pa.array(shared[rows])],
                ["ask", "half", "id", "at", "known", "shared"],
            )

    rows = docs.join(shorter, "id").mapInArrow(
        run, "ask bigint, half bigint, id bigint, at array<bigint>, known boolean, shared boolean"
    )
    # Both hashes together tell windows apart at any size of corpus.
    same = Window.partitionBy("ask", "half")
    rows = rows.withColumns({"earlier": F.col("known") | (F.min("id").over(same) < F.col("id")), "most": F.max("id").over(same)})
    return rows.where("earlier or shared or most > id").groupBy("id").agg(
        F.flatten(F.collect_list(F.when(F.col("earlier"), F.col("at")))).alias("places"),
        F.flatten(F.collect_list(F.when(~F.col("earlier"), F.col("at")))).alias("firsts"),
    )


def _doubled(docs: DataFrame, repeated: DataFrame, words: int) -> DataFrame:
    """``(id, longest)``: the most words, doubled from ``words`` on, of a window that an earlier
    document has too. Each level only reads documents with two neighbouring windows of the
    level before; the last one has none. A text of n words has log2(n / words) levels at most."""
    level, longest = repeated, []
    while True:
        longest.append(level.where(F.size("places") > 0).select("id", F.lit(words).cast("bigint").alias("longest")))
        every = F.concat("places", "firsts")
        level = level.where(F.array_max(every) - F.array_min(every) >= words)
        if level.isEmpty():
            return functools.reduce(DataFrame.unionAll, longest).groupBy("id").agg(F.max("longest").alias("longest"))
        level = store(_extended(docs, level, words, 2 * words), "doubled-passages")
        words *= 2


def remove_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 50) -> DataFrame:
    """Remove from each text every word in a window of ``words`` words that a document with
    a smaller integer ``key`` has too.

    Returns ``key``, ``n_words``, ``n_removed``, ``kept``, the remaining words joined by one
    space, and ``longest_repeat``: the greatest of ``words``, twice, four times ``words`` and
    so on for which an earlier document has a window of so many words too, or 0. Words are
    separated by ASCII white space. Windows are judged on the input. A null text has no
    words. Keys are taken as unique: rows repeated with their key are copies of one
    document, and a row without a key is returned whole. An empty table gives an empty one,
    and other columns are ignored.
    """
    docs = df.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = docs.dropna()
    half = max(1, words // 2)
    shared = store(shared_keys(known, lambda value: _stands(_word_hashes(value), half, words)), "shared-passages")
    repeated = store(_extended(known, shared, half, words), "repeated-passages")
    longest = _doubled(known, repeated, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, places in zip(batch.column("text"), batch.column("places")):
                found = value.as_py().encode().split()
                at = places.values.to_numpy() if places.is_valid else np.zeros(0, np.int64)
                gone = covered(at, words, len(found))
                out.append((len(found), int(gone.sum()), b" ".join(w for w, g in zip(found, gone.tolist()) if not g).decode()))
            total, removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                 batch.column("longest").fill_null(0)],
                [key, "n_words", "n_removed", "kept", "longest_repeat"],
            )

    places = repeated.where(F.size("places") > 0).select("id", "places").join(longest, "id")
    return docs.join(places, "id", "left").mapInArrow(
        run, f"`{key}` bigint, n_words bigint, n_removed bigint, kept string, longest_repeat bigint"
    )


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 50 words that earlier documents have."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "longest_repeat")
