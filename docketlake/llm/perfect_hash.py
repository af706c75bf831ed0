"""Minimal perfect hashes of sharded terms: each term has a slot of its own, without gaps.

A shard is hashed in levels. At each level the terms still left are thrown into about one
and a half bits each; a term that is alone at its bit sets it and is placed, the others go
on to the next level. A term's slot is the number of set bits before its own. The terms are
stored in slot order, so a term from elsewhere that meets a set bit is told apart.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LEVELS = 32
_BITS_PER_TERM = 1.5
_ODD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def term_hashes(terms: pa.Array) -> np.ndarray:
    """64-bit hashes of UTF-8 terms, those of Spark's ``xxhash64``."""
    return np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms.cast(pa.large_binary()).to_pylist()), np.uint64, len(terms))


def _place(hashes: np.ndarray, level: int, bits: np.ndarray | int) -> np.ndarray:
    h = (hashes + np.uint64((level + 1) * _ODD[0] % (1 << 64))) * np.uint64(_ODD[1])
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_ODD[0])
    return ((h ^ (h >> np.uint64(29))) % np.asarray(bits, np.uint64)).astype(np.int64)


def hash_shard(hashes: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """The order of the terms by slot, the 64-bit words of each level, and these words.

    Terms whose whole hashes are equal are never alone; they get the last slots.
    """
    left, order, sizes, words = np.arange(len(hashes)), [], [], []
    for level in range(LEVELS):
        if not len(left):
            break
        size = int(_BITS_PER_TERM * len(left)) // 64 + 1
        at = _place(hashes[left], level, size * 64)
        alone = np.bincount(at, minlength=size * 64)[at] == 1
        bits = np.zeros(size * 64, bool)
        bits[at[alone]] = True
        order.append(left[alone][np.argsort(at[alone])])
        sizes.append(size)
        words.append(np.packbits(bits, bitorder="little").view(np.uint64))
        left = left[~alone]
    return np.concatenate([*order, left]), sizes, np.concatenate(words) if words else np.zeros(0, np.uint64)


class PerfectHashes:
    """The hashes and terms of consecutive shards.

    ``shards`` yields ``(sizes, words, terms)``. ``languages`` tells the number of the first
    shard and the number of shards of each language; ``first`` is the number of the first
    shard held here. Slots count from 0 over all shards held.
    """

    def __init__(self, languages: dict[str, tuple[int, int]], first: int, shards: Iterable[tuple[list[int], bytes, list[str]]]):
        self.languages, self.first = languages, first
        sizes, words, terms = zip(*shards) if (shards := list(shards)) else ((), (), ())
        self.sizes = np.zeros((len(sizes), LEVELS), np.int64)
        for row, size in zip(self.sizes, sizes):
            row[: len(size)] = size
        self.starts = (np.cumsum(self.sizes) - self.sizes.ravel()).reshape(self.sizes.shape)
        self.words = np.frombuffer(b"".join(words), np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.ranks = np.cumsum(counts) - counts
        self.bases = np.concatenate([[0], np.cumsum([len(t) for t in terms])]).astype(np.int64)
        self.terms = pa.array(chain.from_iterable(terms), pa.large_string()).cast(pa.large_binary())
        placed = np.append(self.ranks, counts.sum())[np.append(self.starts[:, 0], len(self.words))]
        # Terms that no level could place.
        self.rest = {
            (shard, terms[shard][i].encode()): int(self.bases[shard]) + i
            for shard in np.flatnonzero(np.diff(placed) < np.diff(self.bases)).tolist()
            for i in range(int(placed[shard + 1] - placed[shard]), len(terms[shard]))
        }

    def span(self, language: str) -> tuple[int, int]:
        """The first slot of a language held here, and the one after its last."""
        first, count = self.languages.get(language, (self.first, 0))
        edges = np.clip([first - self.first, first + count - self.first], 0, len(self.sizes))
        return int(self.bases[edges[0]]), int(self.bases[edges[1]])

    def find(self, language: str, terms: pa.Array) -> np.ndarray:
        """The slot of each term, -1 for those not held."""
        slots = np.full(len(terms), -1, np.int64)
        first, count = self.languages.get(language, (0, 0))
        if not count or not len(terms):
            return slots
        terms = terms.cast(pa.large_binary())
        hashes = term_hashes(terms)
        shard = ((hashes >> np.uint64(1)) % np.uint64(count)).astype(np.int64) + first - self.first
        left = np.flatnonzero((shard >= 0) & (shard < len(self.sizes)))
        for level in range(LEVELS):
            left = left[self.sizes[shard[left], level] > 0]
            if not len(left):
                break
            mine = shard[left]
            at = _place(hashes[left], level, self.sizes[mine, level] * 64)
            word, bit = self.starts[mine, level] + (at >> 6), (at & 63).astype(np.uint64)
            before = self.ranks[word] - self.ranks[self.starts[mine, 0]] + np.bitwise_count(
                self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            held = (self.words[word] >> bit) & np.uint64(1) == 1
            slots[left[held]] = (self.bases[mine] + before)[held]
            left = left[~held]
        found = np.flatnonzero(slots >= 0)
        same = pc.equal(self.terms.take(pa.array(slots[found])), terms.take(pa.array(found))).to_numpy(zero_copy_only=False)
        slots[found[~same]] = -1
        if self.rest:
            for i in np.flatnonzero(slots < 0).tolist():
                slots[i] = self.rest.get((int(shard[i]), terms[i].as_py()), -1)
        return slots
