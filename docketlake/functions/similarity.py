"""String similarity scorers, vectorized over Arrow batches.

These are the only per-pair Python in name matching. They run inside ``pandas_udf``s on
candidate pairs that bounds on length and shared characters have already thinned.

* Indel ratio: ``200 * LCS / (len(a) + len(b))`` rounded half to even, where LCS is the
  longest common subsequence, computed bit-parallel (one big-integer step per character
  of ``b``), so long names cost linear time.
* Gestalt (Ratcliff/Obershelp) ratio: ``2 * M / (len(a) + len(b))`` where ``M`` is the
  recursive sum of longest common blocks; ``difflib`` with no junk heuristic computes it.

The plain functions score one pair. ``lcs_lengths`` and ``gestalt_matches`` go through many
pairs at once, character by character, and leave only very long names to the plain functions.
"""

from __future__ import annotations

import difflib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType


def lcs_length(a: str, b: str) -> int:
    """Length of a longest common subsequence of two strings (bit-parallel)."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def indel_score(a: str, b: str) -> int:
    """``round(200 * LCS / T)`` with halves to even; 0 when both strings are empty."""
    total = len(a) + len(b)
    if total == 0:
        return 0
    return round(200 * lcs_length(a, b) / total)


def gestalt_ratio(a: str, b: str) -> float:
    """Ratcliff/Obershelp ratio with ``a`` as the first sequence; 1.0 when both are empty."""
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def character_signature(name: str) -> tuple[int, int]:
    """Two signed 64-bit numbers with one bit set per (character, occurrence) of ``name``.

    Two names that differ in few characters differ in few bits: every bit set on one side
    only stands for a character that the other side lacks. The first four of each small letter
    and of the space have bits of their own.
    """
    seen: dict[str, int] = {}
    bits = 0
    for ch in name:
        n = seen[ch] = seen.get(ch, -1) + 1
        bits |= 1 << (ord(ch) + 32 * n) % 128
    low, high = bits & (1 << 64) - 1, bits >> 64
    return low - (low >> 63 << 64), high - (high >> 63 << 64)


#: Names up to so many characters are scored together; their places fit the bits of one number.
TOGETHER = 64
#: Pairs scored together, few enough for a processor's cache.
_PAIRS = 2048


def _characters(names: Sequence[str], beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of names of up to ``TOGETHER`` characters, one row each and filled up with
    ``beyond``, and the lengths."""
    lengths = np.fromiter(map(len, names), dtype="int32", count=len(names))
    width = max(int(lengths.max(initial=0)), 1)
    codes = np.array(names, dtype=f"<U{width}").view("<i4").reshape(len(names), width)
    return np.where(np.arange(width) < lengths[:, None], codes, np.int32(beyond)), lengths


def lcs_lengths(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """``lcs_length`` of many pairs of names of up to ``TOGETHER`` characters."""
    (left, _), (right, _) = _characters(a, -1), _characters(b, -2)
    same = np.zeros((len(left), TOGETHER), dtype=bool)
    v = np.full(len(left), np.iinfo("uint64").max, dtype="uint64")
    for column in right.T:
        np.equal(left, column[:, None], out=same[:, : left.shape[1]])
        u = v & np.packbits(same, axis=1, bitorder="little").view("<u8")[:, 0]
        v = (v + u) | (v - u)
    return np.bitwise_count(~v).astype("int64")


def _longest_blocks(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per column, the longest common block of two texts: its length and where it starts in each.
    Of equally long ones, the one that starts first in ``left``, then in ``right``."""
    # One number holds a block's length, then how early it ends in ``left`` and in ``right``.
    one = np.int32(TOGETHER**2)
    run = np.zeros((len(right) + 1, right.shape[1]), dtype="int32")
    best = np.zeros(right.shape[1], dtype="int32")
    places = (TOGETHER - 1 - np.arange(len(right), dtype="int32"))[:, None]
    for i, character in enumerate(left):
        longer = run[:-1] + one
        np.multiply(longer, right == character, out=run[1:])
        found = np.add(run[1:], places, out=longer).max(axis=0) + np.int32((TOGETHER - 1 - i) * TOGETHER)
        np.maximum(best, found, out=best)
    length = best // one
    end_left, end_right = TOGETHER - best // TOGETHER % TOGETHER, TOGETHER - best % TOGETHER
    return length, end_left - length, end_right - length


def gestalt_matches(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Characters in the common blocks of many pairs of names of up to ``TOGETHER`` characters."""
    (left, len_a), (right, len_b) = _characters(a, -1), _characters(b, -2)
    total = np.zeros(len(left), dtype="int64")
    # Parts of pairs still to be matched: the pair, and where its part starts and ends in each name.
    zero = np.zeros_like(len_a)
    pair, a0, a1, b0, b1 = np.arange(len(left)), zero, len_a, zero, len_b
    while len(pair):
        at_a = a0 + np.arange((a1 - a0).max(), dtype="int32")[:, None]
        at_b = b0 + np.arange((b1 - b0).max(), dtype="int32")[:, None]
        part_a = np.where(at_a < a1, left[pair, np.minimum(at_a, left.shape[1] - 1)], -1)
        part_b = np.where(at_b < b1, right[pair, np.minimum(at_b, right.shape[1] - 1)], -2)
        length, i, j = _longest_blocks(part_a, part_b)
        np.add.at(total, pair, length)
        i, j = i + a0, j + b0
        before = (length > 0) & (i > a0) & (j > b0)
        after = (length > 0) & (i + length < a1) & (j + length < b1)
        pair, a0, a1, b0, b1 = (np.concatenate([x[before], y[after]]) for x, y in (
            (pair, pair), (a0, i + length), (i, a1), (b0, j + length), (j, b1)))
    return total


def _in_parts(together, alone, a: pd.Series, b: pd.Series) -> np.ndarray:
    """``together`` over short names, some thousand pairs at a time, and ``alone`` over each other pair."""
    out = np.zeros(len(a), dtype="int64")
    longest = np.maximum(a.str.len(), b.str.len()).to_numpy(dtype="int64")
    short = longest <= TOGETHER
    a, b = a.to_numpy(dtype=object), b.to_numpy(dtype=object)
    places = np.argsort(longest)[: short.sum()]  # names of like length waste no room
    for start in range(0, len(places), _PAIRS):
        part = places[start:start + _PAIRS]
        out[part] = together(a[part], b[part])
    for place in np.flatnonzero(~short):
        out[place] = alone(a[place], b[place])
    return out


def gestalt_match(a: str, b: str) -> int:
    """Characters in the common blocks of two long names, found by searching one in the other."""
    total, parts = 0, [(a, b)]
    while parts:
        a, b = parts.pop()
        start = length = 0
        for i in range(len(a)):
            while i + length < len(a) and a[i:i + length + 1] in b:
                start, length = i, length + 1
        if length:
            total, other = total + length, b.find(a[start:start + length])
            parts += [(a[:start], b[:other]), (a[start + length:], b[other + length:])]
    return total


def indel_scores(a: pd.Series, b: pd.Series) -> pd.Series:
    """``indel_score`` of each pair."""
    total = (a.str.len() + b.str.len()).to_numpy(dtype="int64")
    common = _in_parts(lcs_lengths, lcs_length, a, b)
    return pd.Series(np.rint(200 * common / np.maximum(total, 1)).astype("int32"))


def gestalt_ratios(a: pd.Series, b: pd.Series, least: pd.Series = 0.0) -> pd.Series:
    """``gestalt_ratio`` of each pair, 0 where it is certain to be below ``least``.

    Common blocks are a common subsequence, whose greatest length is found much faster.
    """
    total = (a.str.len() + b.str.len()).to_numpy(dtype="int64")
    ratio = lambda common, total: np.where(total > 0, 2.0 * common / np.maximum(total, 1), 1.0)
    able = np.flatnonzero(ratio(_in_parts(lcs_lengths, lcs_length, a, b), total) >= np.asarray(least))
    out = np.zeros(len(a))
    out[able] = ratio(_in_parts(gestalt_matches, gestalt_match, a.iloc[able], b.iloc[able]), total[able])
    return pd.Series(out)


@pandas_udf(StructType().add("s0", LongType()).add("s1", LongType()))
def character_signature_udf(name: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([character_signature(x) for x in name], columns=["s0", "s1"], dtype="int64")


# Declared non-deterministic, as a condition on the score would otherwise compute it again.
indel_score_udf = pandas_udf(indel_scores, IntegerType()).asNondeterministic()
gestalt_ratio_udf = pandas_udf(gestalt_ratios, DoubleType()).asNondeterministic()
