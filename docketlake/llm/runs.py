"""Periodic runs: stretches in which the same words come round again and again.

Runs are found as their words arrive, by catchers over power-of-two blocks. Whenever a block
of ``2**k`` words is complete, a catcher keeps its fingerprint and watches the next
``2**(k+1)`` words: each further word ends a new suffix of ``2**k`` words, and a suffix that
equals the block at distance p shows two words for word equal stretches p apart, a square of
period p. Squares of one period on neighbouring blocks merge into a run, whose ends are then
found by comparing ever shorter blocks.

A run with a period of ``2**k`` to ``2**(k+1) - 1`` words that holds it three times always
has a complete block of ``2**k`` words which comes again one period later, so every run is
caught at that level. The fingerprints of one level are made from those of the level below.
All words of a batch of texts advance together, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.llm.tokens import batch_slices
from docketlake.llm.windows import covered

#: A run has this many words, and this many times its period, at least.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The smallest block. Two of them and a period of up to 8 words fit into the shortest run.
_FIRST_LEVEL = 3
_BYTES_AT_ONCE = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD[1]
    return h ^ (h >> np.uint64(29))


def _doubled(prints: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of stretches of ``2 * width`` words from those of ``width`` words."""
    return _mixed(prints[:-width] * _ODD[0] + prints[width:]) if len(prints) > width else prints[:0]


def _caught(prints: np.ndarray, width: int, near: bool) -> tuple[np.ndarray, np.ndarray]:
    """Blocks whose words come again, as their starts and the distances (``width`` up to
    twice that, and with ``near`` the smaller ones too)."""
    blocks, distances = [], []
    for least in (0, width) if near else (width,):
        rows = -(-max(0, len(prints) - least) // width)
        later = np.zeros(rows * width, np.uint64)  # the last block may see fewer words than the others
        later[: max(0, len(prints) - least)] = prints[least:]
        same = later.reshape(rows, width) == prints[: rows * width : width, None]
        block, distance = np.nonzero(same)
        blocks.append(block * width)
        distances.append(distance + least)
    block, distance = np.concatenate(blocks), np.concatenate(distances)
    return block[distance > 0], distance[distance > 0]


def _reach(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on (``step`` 1), or before it (-1), equal those a period
    later; there are fewer than the largest of ``levels`` spans."""
    reach = np.zeros(len(at), np.int64)
    for level in reversed(range(len(levels) - 1)):
        width, prints = 1 << level, levels[level]
        start = at + reach if step > 0 else at - reach - width
        inside = (start >= 0) & (start + period < len(prints))
        start = np.where(inside, start, 0)
        other = np.where(inside, start + period, 0)
        reach += np.where(inside & (prints[start] == prints[other]), width, 0)
    return reach


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Maximal periodic runs of ``words`` as rows ``(start, length, period)``, by start.

    ``words`` are numbers that are equal for equal words; ``longest`` bounds a run's length.
    """
    levels, found = [_mixed(words.astype(np.uint64) + np.uint64(1))], [np.zeros((0, 3), np.int64)]
    while LEAST_PERIODS << (len(levels) - 1) <= longest or len(levels) <= _FIRST_LEVEL:
        level, width = len(levels) - 1, 1 << (len(levels) - 1)
        if level >= _FIRST_LEVEL:
            block, period = _caught(levels[level], width, near=level == _FIRST_LEVEL)
            order = np.lexsort((block, period))
            block, period = block[order], period[order]
            joined = (np.diff(block) == width) & (np.diff(period) == 0)
            first, last = np.append(True, ~joined)[: len(block)], np.append(~joined, True)[: len(block)]
            period, begin, end = period[first], block[first], block[last] + width
            begin = begin - _reach(levels, begin, period, -1)
            end = end + _reach(levels, end, period, 1) + period
            found.append(np.stack([begin, end - begin, period], axis=1))
        levels.append(_doubled(levels[level], width))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    # A run is also caught with multiples of its period; the smallest comes first here.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    same = np.all(runs[1:, :2] == runs[:-1, :2], axis=1)
    runs = runs[np.append(True, ~same)[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of each text, and the text with each run cut to its first period.

    Returns ``key``, ``n_words``, ``runs`` (``start``, ``length`` and smallest ``period`` in
    words, by start, then period) and ``collapsed``, the words left, joined by one space. A
    run has at least 24 words and three periods, and no neighbouring word continues it.
    Words are separated by ASCII white space. Every row is judged for itself: repeated rows
    and rows without a key each give a row, a null text has no words, and an empty table
    gives an empty one. Memory grows with the longest single text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in batch_slices(batch.column(1), _BYTES_AT_ONCE):
                part = batch.slice(start, stop - start)
                texts = [(t or "").encode().split() for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), *_collapsed(texts)], ["key", "n_words", "runs", "collapsed"])

    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = rows.mapInArrow(
        run, f"key {dict(rows.dtypes)['key']}, n_words bigint, "
             "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return found.withColumnRenamed("key", key)


def _collapsed(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and remaining words of each text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    # A word of its own stands after each text, so no run crosses from one into the next.
    starts = np.cumsum(sizes + 1) - (sizes + 1)
    coded = pa.array(chain.from_iterable(texts), pa.large_binary()).dictionary_encode()
    words = np.arange(len(coded.dictionary), len(coded.dictionary) + int((sizes + 1).sum()), dtype=np.int64)
    real = np.ones(len(words), bool)
    real[starts + sizes] = False
    words[real] = coded.indices.to_numpy(zero_copy_only=False)
    runs = find_runs(words, int(sizes.max(initial=0)))
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    gone = covered(runs[:, 0] + runs[:, 2], runs[:, 1] - runs[:, 2], len(words))
    touched = set(owner.tolist())
    left = [
        b" ".join(t if i not in touched else [w for w, g in zip(t, gone[at : at + len(t)].tolist()) if not g]).decode()
        for i, (t, at) in enumerate(zip(texts, starts.tolist()))
    ]
    columns = [pa.array(runs[:, 0] - starts[owner]), pa.array(runs[:, 1].copy()), pa.array(runs[:, 2].copy())]
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    listed = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return pa.array(sizes), listed, pa.array(left, pa.string())


def summarize_runs(found: DataFrame) -> DataFrame:
    """Replace the results of ``collapse_runs`` by their digest.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    length over period) of the run that repeats most often, ties to the smallest start, then
    period, nulls without runs; and SHA-256 sums of the list of runs and of the collapsed text.
    """
    # Cross products compare the ratios exactly.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(r, best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        *[c for c in found.columns if c not in ("runs", "collapsed")],
        F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
