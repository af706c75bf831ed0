"""Repeated byte strings, found with sampled suffix arrays in a logarithmic index family.

A suffix array of all bytes would be many times the size of the text. So suffixes are
sampled by content: each string of the wanted length is represented by the seed in it (a
short string) with the smallest hash. Equal strings have equal seeds, hence

1. only seeds that several documents have can lie in a repeated string;
2. all occurrences of a repeated string meet in the task that its seed belongs to.

A seed at the edge of a common passage has other surroundings in every document. Strings of
such common seeds travel one by one and meet by their own hash instead, so that no task
gets all of them.

There the seeds come in groups, and the documents of a group in ascending order, batch after
batch. A batch's suffixes are sorted (its suffix array) and looked up in the arrays of all
earlier batches, which are kept as levels. Levels of like size are merged, so there are only
logarithmically many of them.

Corpora grow crawl by crawl. With a stored index the sampled suffixes of each crawl are kept
in levels too, as tables, so the next crawl is compared with all earlier ones without their
texts. Levels of as many crawls merge, like the digits of a binary counter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm.tables import store
from docketlake.llm.windows import (
    covered, first_in_batch, holds, powers, shared_keys, sliding_min, spread_keys, window_hashes,
)
from docketlake.sources.tables import read_table

SEED_BYTES = 20
#: Strings starting at so many places at most travel together, so that rows stay small.
_RUN = 64
#: A seed is common if it stands for more strings than this. At most so many seeds count as
#: common, the most frequent ones: a seed beyond them has less than that part of all strings.
_COMMON = 1 << 16
_MOST_COMMON = 1 << 20
#: A task takes its seeds in 2**4 groups, one after another, and indexes one at a time.
_GROUP_BITS = 4
#: Seeds are dealt out by so many bits of their hash, which take less room than the seeds.
_PLACE_BITS = 24
_BLOCK = 1 << 18
_STRINGS = "seed bigint, id bigint, starts array<bigint>, count int, text binary"
#: Stands for the documents of earlier crawls, before all others.
_EARLIER = -(1 << 63)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class SuffixLevels:
    """Sorted arrays of fixed-width keys with the smallest document id of each key."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def scan(self, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The smallest id that each key had so far or has in this batch; then the batch joins
        the index."""
        order = np.lexsort((ids,)) if len(ids) and np.any(np.diff(ids) < 0) else np.arange(len(ids))
        order = order[np.argsort(keys[order], kind="stable")]
        array, numbers = keys[order], ids[order]
        new = np.ones(len(array), bool)
        new[1:] = array[1:] != array[:-1]
        array, least = array[new], numbers[new]
        answer = least.copy()
        for level, owners in self.levels:
            at = np.minimum(np.searchsorted(level, array), len(level) - 1)
            answer = np.where(level[at] == array, np.minimum(answer, owners[at]), answer)
        self._add(array, answer)
        out = np.zeros(len(ids), np.int64)
        out[order] = answer[np.cumsum(new) - 1]
        return out

    def _add(self, array: np.ndarray, owners: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) <= 2 * len(array):
            older, theirs = self.levels.pop()
            array, owners = np.concatenate([older, array]), np.concatenate([theirs, owners])
            order = np.argsort(array, kind="stable")  # two sorted runs: a merge; the older id comes first
            array, owners = array[order], owners[order]
            new = np.ones(len(array), bool)
            new[1:] = array[1:] != array[:-1]
            array, owners = array[new], owners[new]
        if len(array):
            self.levels.append((array, owners))


def _seeds(text: bytes, length: int) -> np.ndarray:
    """For each string of ``length`` bytes in ``text``, the hash of the seed that stands for it."""
    values = np.frombuffer(text, np.uint8)
    parts = [np.zeros(0, np.uint64)]
    for a in range(0, len(values) - length + 1, _BLOCK):  # long texts go in blocks
        block = _BYTE_VALUES[values[a : a + _BLOCK + length - 1]]
        parts.append(sliding_min(window_hashes(block, SEED_BYTES), length - SEED_BYTES + 1))
    return np.concatenate(parts)


def _runs(found: np.ndarray, held: np.ndarray | None = None) -> Iterator[tuple[int, int, int]]:
    """Seed, start and number of the strings that neighbour each other and have one seed,
    ``_RUN`` at most. ``held`` tells which strings to take."""
    edges = np.append(np.flatnonzero(np.diff(found) != 0) + 1, len(found))
    begins = np.append(0, edges[:-1])
    if held is None:
        held = np.ones(len(found), bool)
    taken = held[begins] if len(found) else np.zeros(1, bool)
    begins, ends = begins[taken], edges[taken]
    for a, b, seed in zip(begins.tolist(), ends.tolist(), found[begins].tolist()):
        for start in range(a, b, _RUN):
            yield seed, start, min(_RUN, b - start)


def _shared_seeds(docs: DataFrame, length: int, earlier: DataFrame | None = None) -> DataFrame:
    """The seeds that each document shares with others, and which seeds are common."""
    known = None if earlier is None else earlier.groupBy(F.col("seed").alias("ask")).agg(F.sum("count").alias("places"))
    return store(shared_keys(docs, lambda value: _seeds(value.encode(), length), _COMMON, known), "shared-seeds")


def _common_seeds(shared: DataFrame) -> np.ndarray:
    often = shared.select(F.explode("common").alias("c")).select("c.*").distinct()
    often = often.orderBy(F.desc("places")).limit(_MOST_COMMON).select("ask").collect()
    return np.array([r[0] for r in often], np.int64).view(np.uint64)


def _single_strings(texts: pa.Array, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each string of the runs ``texts``: its run, its place in that, its hash and its bytes."""
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    sizes = counts + length - 1
    run = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[run] + step
    rows = np.lib.stride_tricks.sliding_window_view(data, length)[at]
    offsets = np.arange(len(at) + 1, dtype=np.int32) * length
    strings = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])
    return run, step, window_hashes(_BYTE_VALUES[data], length)[at], strings


def _strings(docs: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Runs of strings that start at neighbouring places and have one shared seed.

    Runs of common seeds are cut into single strings, with their hash for a seed. ``starts``
    are the places of a run in its document, which may repeat itself.

    ``text`` holds the bytes of the run's strings. It is null where an earlier document
    of the same batch has the same bytes: then the whole run is known to be repeated.
    """
    common = _common_seeds(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, starts, counts, owners, texts = [], [], [], [], []
            for number, text, keys in zip(batch.column("id").to_numpy(), batch.column("text"), batch.column("keys")):
                data = text.as_py().encode()
                found = _seeds(data, length)
                for seed, start, count in _runs(found, holds(keys, found)):
                    seeds.append(seed)
                    starts.append(start)
                    counts.append(count)
                    owners.append(number)
                    texts.append(data[start : start + count + length - 1])
            owners, starts, counts = (np.array(x, np.int64) for x in (owners, starts, counts))
            seeds, texts = np.array(seeds, np.uint64), pa.array(texts, pa.binary())
            same = texts.dictionary_encode().indices.to_numpy()
            _, least = first_in_batch(same, owners)
            cut = (least == owners) & np.isin(seeds, common)
            yield rows(same, least, seeds, owners, starts, counts, texts, np.flatnonzero(~cut))
            cut = np.flatnonzero(cut)
            for a in range(0, len(cut), _BLOCK // _RUN):
                part = cut[a : a + _BLOCK // _RUN]
                of, step, hashes, singles = _single_strings(texts.take(pa.array(part)), counts[part], length)
                of = part[of]
                _, least = first_in_batch(hashes, owners[of])
                yield rows(hashes, least, hashes, owners[of], starts[of] + step, np.ones_like(of), singles, np.arange(len(of)))

    def rows(same: np.ndarray, least: np.ndarray, seeds: np.ndarray, owners: np.ndarray, starts: np.ndarray,
             counts: np.ndarray, texts: pa.Array, at: np.ndarray) -> pa.RecordBatch:
        """The runs ``at`` as rows, one for each document and value of ``same``, which the
        document ``least`` has first."""
        at = at[np.lexsort((owners[at], same[at]))]
        new = np.diff(same[at], prepend=same[at[:1]]) != 0
        new[:1] = True
        begins = np.flatnonzero(new | (np.diff(owners[at], prepend=0) != 0))
        places = pa.ListArray.from_arrays(pa.array(np.append(begins, len(at)).astype(np.int32)), pa.array(starts[at]))
        at = at[begins]
        seeds, owners, known = seeds[at], owners[at], least[at] < owners[at]
        texts = texts.take(pa.array(at))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.where(known, spread_keys(seeds, owners), seeds).view(np.int64)), pa.array(owners),
                places, pa.array(counts[at].astype(np.int32)),
                texts if not known.any() else pa.array(texts.to_numpy(zero_copy_only=False), pa.binary(), mask=known),
            ],
            ["seed", "id", "starts", "count", "text"],
        )

    return docs.join(shared.drop("common"), "id").mapInArrow(run, _STRINGS)


def _level_paths(index: str, length: int, batches: int) -> list[tuple[int, str]]:
    """First batch and folder of each level that an index of so many batches consists of: one
    for each binary digit of their number."""
    paths, at = [], 0
    for size in (1 << bit for bit in reversed(range(batches.bit_length())) if batches >> bit & 1):
        paths.append((at + 1, f"{index.rstrip('/')}/strings-of-{length}/batches-{at + 1}-{at + size}"))
        at += size
    return paths


def _read_levels(spark: SparkSession, paths: list[str], length: int) -> DataFrame:
    levels = spark.read.schema("seed bigint, text binary").parquet(*paths)
    return levels.withColumn("count", F.octet_length("text") - (length - 1))


def _add_level(docs: DataFrame, length: int, index: str, batch: int) -> None:
    """Store the runs of ``docs``, merged with the levels that hold as many batches.

    A level is a set of strings, so a batch that is added again after a failure does no harm.
    Levels that went into a greater one are left in place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch.column("text") for batch in batches):
            for data in (text.as_py().encode() for text in texts):
                runs = list(_runs(_seeds(data, length)))
                for a in range(0, len(runs), _BLOCK // _RUN):  # long texts go in blocks
                    part = runs[a : a + _BLOCK // _RUN]
                    seeds = np.array([r[0] for r in part], np.uint64).view(np.int64)
                    strings = pa.array([data[at : at + n + length - 1] for _, at, n in part], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(seeds), strings], ["seed", "text"])

    strings = docs.select("text").mapInArrow(run, "seed bigint, text binary")
    first, path = _level_paths(index, length, batch)[-1]
    merged = [older for start, older in _level_paths(index, length, batch - 1) if start >= first]
    if merged:
        strings = strings.unionByName(_read_levels(docs.sparkSession, merged, length).drop("count"))
    strings.distinct().sortWithinPartitions("seed").write.mode("append").parquet(path)


def _earlier_strings(earlier: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """The runs of stored levels whose seeds the new documents have, in the form of ``_strings``."""
    common = _common_seeds(shared)
    low = lambda c: F.col(c).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)).alias("low")
    asked = shared.select(F.explode("keys").alias("key")).select(low("key")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = np.isin(batch.column("seed").to_numpy().view(np.uint64), common)
            whole = batch.filter(pa.array(~cut))
            yield rows(whole.column("seed").to_numpy(), whole.column("count").to_numpy(), whole.column("text"))
            cut = np.flatnonzero(cut)
            for a in range(0, len(cut), _BLOCK // _RUN):
                part = batch.take(pa.array(cut[a : a + _BLOCK // _RUN]))
                _, _, hashes, singles = _single_strings(part.column("text"), part.column("count").to_numpy().astype(np.int64), length)
                yield rows(hashes.view(np.int64), np.ones(len(hashes), np.int32), singles)

    def rows(seeds: np.ndarray, counts: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
        n = len(seeds)
        places = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32)), pa.array(np.zeros(n, np.int64)))
        columns = [pa.array(seeds), pa.array(np.full(n, _EARLIER)), places, pa.array(counts), texts]
        return pa.RecordBatch.from_arrays(columns, ["seed", "id", "starts", "count", "text"])

    met = earlier.select("*", low("seed")).join(asked, "low", "left_semi")
    return met.select("seed", "count", "text").mapInArrow(run, _STRINGS)


def _by_group(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    groups = batch.column("group").to_numpy()
    edges = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
    for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield batch.slice(start, stop - start)


def _repeated(strings: DataFrame, length: int) -> DataFrame:
    """``(id, span)``: runs of places where a string starts that also starts in a document with
    a smaller id. A span is one number, which ``_span`` makes of a run's start and count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, whole, suffixes = None, SuffixLevels(), SuffixLevels()
        for batch in (part for batch in batches for part in _by_group(batch)):
            if batch.column("group")[0].as_py() != group:  # equal strings never stand in two groups
                group, whole, suffixes = batch.column("group")[0].as_py(), SuffixLevels(), SuffixLevels()
            ids, counts = (batch.column(c).to_numpy() for c in ("id", "count"))
            places, n_places = batch.column("starts").flatten().to_numpy(), batch.column("starts").value_lengths().to_numpy()
            asks = np.flatnonzero(batch.column("text").is_valid().to_numpy(zero_copy_only=False))
            repeated = np.ones(len(ids), bool)
            # A run that an earlier document has byte for byte needs no closer look.
            texts = batch.column("text").take(pa.array(asks))
            data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
            sizes = counts[asks].astype(np.int64) + length - 1
            ends = np.cumsum(sizes)
            repeated[asks] = whole.scan(_run_hashes(data, ends - sizes, ends), ids[asks]) < ids[asks]
            every, starts = _listed(places, n_places, np.flatnonzero(repeated))
            out = [(ids[repeated][every], starts, counts[repeated][every])]
            # Of the others, every suffix is sorted and looked up by itself.
            rest = ~repeated[asks]
            n = counts[asks][rest].astype(np.int64)
            owner = np.repeat(asks[rest], n)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat((ends - sizes)[rest], n) + step
            if len(at):
                rows = np.lib.stride_tricks.sliding_window_view(data, length)[at]
                keys = np.ascontiguousarray(rows).view(f"S{length}").ravel()
                hit = suffixes.scan(keys, ids[owner]) < ids[owner]
                every, starts = _listed(places, n_places, owner[hit])
                out.append((ids[owner[hit]][every], starts + step[hit][every], np.ones(len(every), np.int32)))
            ids, starts, counts = (np.concatenate(c) for c in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(_span(starts, counts))], ["id", "span"])

    ordered = _dealt_out(strings).withColumn("group", F.shiftright("place", _PLACE_BITS - _GROUP_BITS))
    return ordered.drop("place").sortWithinPartitions("group", "id").mapInArrow(run, "id bigint, span bigint")


def _dealt_out(strings: DataFrame) -> DataFrame:
    """``strings`` with all rows of a seed in one partition, and with a ``place`` instead of the seed."""
    place = F.xxhash64("seed").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")
    return strings.select(place.alias("place"), "id", "starts", "count", "text").repartition("place")


def _span(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return starts << 32 | counts


def _start_and_count(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> 32, spans & 0xFFFFFFFF


def _listed(values: np.ndarray, sizes: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of ``lists``, given by number, and for each value which of ``lists`` it is from."""
    n = sizes[lists].astype(np.int64)
    of = np.repeat(np.arange(len(lists)), n)
    first = (np.cumsum(sizes) - sizes)[lists] - (np.cumsum(n) - n)
    return of, values[np.arange(len(of)) + first[of]]


def _run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``data``."""
    up, down = powers(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    return (sums[ends] - sums[starts]) * down[starts] ^ (ends - starts).astype(np.uint64) << np.uint64(56)


def remove_repeated_strings(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50,
                            as_text: bool = False, index: str | None = None, batch: int = 1) -> DataFrame:
    """Remove from each text every byte of a string of ``length`` bytes that also starts in a
    document with a smaller integer ``key``.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining UTF-8 bytes. With ``as_text`` these are made a string, without the
    characters that a cut went through. Matches lie inside documents and are judged on
    the input. A null text is empty. Keys are taken as unique: rows repeated with their
    key are copies of one document, and a row without a key is returned whole. An empty
    table gives an empty one, and other columns are ignored.

    With a folder ``index``, ``df`` is batch number ``batch`` (from 1) of a growing corpus:
    strings of earlier batches are removed as well, whatever the keys there, and those of
    this batch join the index. A batch may be run again. The index takes about four times
    the bytes of the distinct texts before compression, in one level for each binary digit
    of ``batch``; folders of levels whose batches a greater one holds may be deleted.
    """
    docs = df.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = docs.dropna()
    levels = [path for _, path in _level_paths(index, length, batch - 1)] if index else []
    earlier = _read_levels(df.sparkSession, levels, length) if levels else None
    shared = _shared_seeds(known, length, earlier)
    strings = _strings(known, shared, length)
    if earlier is not None:
        strings = strings.unionByName(_earlier_strings(earlier, shared, length))
    spans = _repeated(strings, length).groupBy("id").agg(F.collect_list("span").alias("spans"))
    spans = store(spans, "repeated-strings")
    if index:
        _add_level(known, length, index, batch)
    kind = pa.string() if as_text else pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, found in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(value.as_py().encode(), np.uint8)
                if not found.is_valid:
                    out.append((len(data), 0, 0, data.tobytes()))
                    continue
                start, count = _start_and_count(found.values.to_numpy())
                gone = covered(start, count + length - 1, len(data))
                runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            columns = list(zip(*out)) or [()] * 4
            kept = pa.array([k.decode(errors="ignore") for k in columns[3]] if as_text else columns[3], kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]), kept],
                [key, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return docs.join(spans, "id", "left").mapInArrow(
        run, f"`{key}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept {kind}"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 50-byte strings that earlier documents have."""
    kept = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
