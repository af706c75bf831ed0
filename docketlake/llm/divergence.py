"""Audit of how far the sources of a language differ in their words.

The first pass counts in how many documents of a language each term stands, exactly, and
keeps those that enough documents have. The kept terms of a language are dealt into shards
by hash, and each shard gets a minimal perfect hash. The second pass gets these hashes as a
broadcast, finds the slot of every word, and increments dense counters: one per slot for
each pair of language and source. The broadcast holds a bounded number of terms; a larger
vocabulary takes several passes over the texts, each with the next terms.

Counts meet again by shard. There all sources of the language stand side by side, and the
differences between them are summed over the shard's terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketlake.llm.perfect_hash import PerfectHashes, hash_shard, term_hashes
from docketlake.llm.tables import store
from docketlake.llm.tokens import batch_slices
from docketlake.sources.tables import read_table

SCALE_DIGITS = 9
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
_SHARD_TERMS = 4096
#: Terms in one broadcast, about 40 bytes each, and bytes of counters in one task.
_PASS_TERMS = 2 << 20
_BYTES_AT_ONCE = 4 << 20
_COUNTER_BYTES = 64 << 20
#: Languages whose sizes every task may get as a broadcast, about 1 MB.
_FEW_LANGUAGES = 10_000
#: What is no letter parts terms; A to Z become small.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All terms of a column: the row of each, its number among the distinct terms, and these."""
    texts = pa.concat_arrays([texts]).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]).translate(_LETTERS)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)])
    split = pc.split_pattern(plain, " ")
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    coded = split.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    real = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)[numbers] > 0 if len(numbers) else np.zeros(0, bool)
    return rows[real], numbers[real], coded.dictionary


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[starts], np.diff(np.append(starts, len(values)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in batch_slices(batch.column("text"), _BYTES_AT_ONCE):
            yield batch.slice(start, stop - start)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each language each term of a batch stands."""
    for part in _slices(batches):
        rows, numbers, terms = _terms(part.column("text"))
        langs = part.column("lang").dictionary_encode()
        once, _ = _counted(rows * len(terms) + numbers)
        lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[once // max(1, len(terms))]
        pairs, counts = _counted(lang * len(terms) + once % max(1, len(terms)))
        yield pa.RecordBatch.from_arrays([
            langs.dictionary.take(pa.array(pairs // max(1, len(terms)))).cast(pa.string()),
            terms.take(pa.array(pairs % max(1, len(terms)))).cast(pa.string()), pa.array(counts.astype(np.int64)),
        ], ["lang", "term", "n"])


def _shard(table: pa.Table) -> pa.Table:
    """One shard's perfect hash, with the terms in slot order."""
    order, sizes, words = hash_shard(term_hashes(table["term"].combine_chunks()))
    return pa.table({
        "lang": table["lang"][:1], "shard": table["shard"][:1], "sizes": pa.array([sizes], pa.list_(pa.int32())),
        "words": pa.array([words.tobytes()]), "terms": pa.array([table["term"].take(pa.array(order)).to_pylist()], pa.list_(pa.string())),
    })


class _Counters:
    """Dense counters of one task: a row of slots for each source of a language."""

    def __init__(self, hashes: PerfectHashes, most_bytes: int):
        self.hashes, self.most_bytes, self.bytes = hashes, most_bytes, 0
        self.rows: dict[str, dict[str, np.ndarray]] = {}

    def add(self, lang: str, source: str, slots: np.ndarray) -> Iterator[pa.RecordBatch]:
        first, end = self.hashes.span(lang)
        held = self.rows.setdefault(lang, {})
        if source not in held:
            if self.bytes and self.bytes + 8 * (end - first) > self.most_bytes:
                yield from self.emptied()
                held = self.rows.setdefault(lang, {})
            held[source] = np.zeros(end - first, np.int64)
            self.bytes += 8 * (end - first)
        np.add.at(held[source], slots - first, 1)

    def emptied(self) -> Iterator[pa.RecordBatch]:
        """The counts so far by shard, without zeros, and the sum of each source as shard -1."""
        bases = self.hashes.bases
        for lang, held in self.rows.items():
            first_shard = self.hashes.languages.get(lang, (0, 0))[0]
            first, end = self.hashes.span(lang)
            for source, counts in held.items():
                slots = np.flatnonzero(counts)
                shards = np.flatnonzero((bases[:-1] >= first) & (bases[1:] <= end) & (np.diff(bases) > 0))
                edges = np.searchsorted(slots + first, np.append(bases[shards], end))
                local = slots + first - np.repeat(bases[shards], np.diff(edges))
                lists = pa.array(np.concatenate([[0, 0], edges[1:]]), pa.int32())
                sums = np.concatenate([[counts.sum()], np.zeros(len(shards), np.int64)])
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(sums)), pa.array(np.concatenate([[-1], shards + self.hashes.first - first_shard])),
                    pa.array([source] * len(sums)), pa.array(sums), pa.ListArray.from_arrays(lists, pa.array(local.astype(np.int32))),
                    pa.ListArray.from_arrays(lists, pa.array(counts[slots])),
                ], ["lang", "shard", "source", "total", "slots", "counts"])
        self.rows, self.bytes = {}, 0


def _recount(docs: DataFrame, hashes: PerfectHashes) -> DataFrame:
    """How often each term of ``hashes`` stands in the documents of each language and source."""
    shared, most_bytes = docs.sparkSession.sparkContext.broadcast(hashes), _COUNTER_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = _Counters(shared.value, most_bytes)
        for part in _slices(batches):
            rows, numbers, terms = _terms(part.column("text"))
            groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
            pairs = list(map(tuple, (g.values() for g in groups.to_pylist())))
            known = {pair: i for i, pair in enumerate(dict.fromkeys(pairs))}
            group = np.array([known[p] for p in pairs], np.int64)[rows]
            order = np.argsort(group.astype(np.uint16) if len(known) < 1 << 16 else group, kind="stable")
            numbers, edges = numbers[order], np.searchsorted(group[order], np.arange(len(known) + 1))
            slot_of: dict[str, np.ndarray] = {}
            for lang in dict.fromkeys(lang for lang, _ in known):
                used = np.zeros(len(terms), bool)
                for (other, _), i in known.items():
                    if other == lang:
                        used[numbers[edges[i] : edges[i + 1]]] = True
                slot_of[lang] = np.full(len(terms), -1, np.int64)
                slot_of[lang][used] = shared.value.find(lang, terms.filter(pa.array(used)))
            for (lang, source), i in known.items():
                slots = slot_of[lang][numbers[edges[i] : edges[i + 1]]]
                yield from counters.add(lang, source, slots[slots >= 0])
        yield from counters.emptied()

    return docs.mapInArrow(run, "lang string, shard bigint, source string, total bigint, slots array<int>, counts array<bigint>")


def scaled_shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * counts / total)`` for counts up to ``total``, without overflow."""
    share, rest = np.zeros(counts.shape, np.int64), counts.copy()
    for _ in range(SCALE_DIGITS // 3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest %= total
    return share + 1


def _compare(lang: str, terms: list[str], n_terms: int, totals: dict[str, int], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What one shard adds to each pair of sources, and each source's most typical terms."""
    names = list(totals)
    size = np.array(list(totals.values()), np.int64) + n_terms
    shares = scaled_shares(counts + 1, size[:, None]) if terms else counts
    everywhere = scaled_shares(counts.sum(axis=0) + 1, size.sum() - n_terms * (len(names) - 1)) if terms else shares[:0]
    by_term = np.argsort(np.argsort(np.array([t.encode() for t in terms], object))) if terms else None
    for i, name in enumerate(names):
        value = ((shares[i] - shares) ** 2 // shares).sum(axis=1) if terms else np.zeros(len(names), np.int64)
        others = np.arange(len(names)) != i
        items, values, parts = [n for n in names if n != name], value[others], ["pair"] * (len(names) - 1)
        if terms:
            typical = np.flatnonzero((counts[i] > 0) & (shares[i] > everywhere))
            surplus = (shares[i] - everywhere)[typical] ** 2 // everywhere[typical]
            top = np.lexsort((by_term[typical], -surplus))[:TOP_TERMS]
            items += [terms[t] for t in typical[top].tolist()]
            values, parts = np.concatenate([values, surplus[top]]), parts + ["term"] * len(top)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(items), pa.string()), pa.array([name] * len(items), pa.string()), pa.array(parts, pa.string()),
             pa.array(items, pa.string()), pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])


def _compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sources shard by shard. A shard's rows come together: first its terms,
    then the sources of the language, then the counts."""
    key, terms, n_terms, totals, places, counts = None, [], 0, {}, {}, None

    def finished() -> Iterator[pa.RecordBatch]:
        if key:
            yield from _compare(key[0], terms, n_terms, totals, np.zeros((len(totals), len(terms)), np.int64) if counts is None else counts)

    for batch in batches:
        columns = [batch.column(c) for c in ("lang", "shard", "kind", "source", "total", "n_terms", "terms", "slots", "counts")]
        for lang, shard, kind, source, total, kept, words, slots, found in zip(*columns):
            if (here := (lang.as_py(), shard.as_py())) != key:
                yield from finished()
                key, terms, n_terms, totals, places, counts = here, [], 0, {}, {}, None
            if kind.as_py() == 0:
                terms = words.as_py()
            elif kind.as_py() == 1:
                n_terms, totals[source.as_py()] = kept.as_py(), total.as_py()
                places[source.as_py()] = len(places)
            else:
                if counts is None:
                    counts = np.zeros((len(totals), len(terms)), np.int64)
                counts[places[source.as_py()], slots.values.to_numpy()] += found.values.to_numpy()
    yield from finished()


def audit_sources(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """How each source of a language differs from the others, and by which words.

    Words are runs of letters, with A to Z as small letters; a language keeps those that at
    least ``LEAST_DOCUMENTS`` of its documents have. A source's share of a word is
    ``1 + floor(10**9 * (count + 1) / (words + kept words))``, with counts of kept words only.
    From share p to share q the difference is ``floor((p - q)**2 / q)``. Returns
    ``(lang, source, part, item, value, rank)``: for part ``pair`` the sum of all differences
    to each other source of the language, for part ``term`` the ``TOP_TERMS`` words that the
    source uses more than its language does, with their difference. Ranks go from 1 by
    falling value, ties by item.

    Nulls count as empty strings. Repeated rows are documents of their own. A source without
    kept words still gets its pairs; a language with one source has none. An empty table gives
    an empty result. Other columns are ignored.
    """
    spark = df.sparkSession
    docs = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])
    kept = store(
        docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n bigint")
        .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS).drop("n"), "kept-terms")
    languages, number = {}, 0
    sizes = [(r["lang"], r["count"], -(-r["count"] // _SHARD_TERMS)) for r in kept.groupBy("lang").count().orderBy("lang").collect()]
    for name, _, n_shards in sizes:
        languages[name] = (number, n_shards)
        number += n_shards
    layout = spark.createDataFrame([(*s, languages[s[0]][0]) for s in sizes], "lang string, n_terms bigint, n_shards bigint, first bigint")
    if len(sizes) <= _FEW_LANGUAGES:  # one language may hold most rows
        layout = F.broadcast(layout)
    shard = F.shiftrightunsigned(F.xxhash64("term"), 1) % F.col("n_shards")
    shards = store(
        kept.join(layout, "lang").select("lang", shard.alias("shard"), "term").groupBy("lang", "shard")
        .applyInArrow(_shard, "lang string, shard bigint, sizes array<int>, words binary, terms array<string>"), "perfect-hashes")

    numbered, counts = shards.join(layout, "lang").withColumn("number", F.col("first") + F.col("shard")), None
    step = max(1, _PASS_TERMS // _SHARD_TERMS)
    for first in range(0, max(1, number), step):
        held = {r["number"]: (r["sizes"], bytes(r["words"]), r["terms"]) for r in
                numbered.where(F.col("number").between(first, first + step - 1)).select("number", "sizes", "words", "terms").collect()}
        hashes = PerfectHashes(languages, first, [held.get(i, ([], b"", [])) for i in range(first, min(number, first + step))])
        found = store(_recount(docs, hashes), "term-counts")
        counts = found if counts is None else counts.unionByName(found)

    totals = counts.where("shard = -1").groupBy("lang", "source").agg(F.sum("total").alias("total"))
    every_shard = F.explode(F.sequence(F.lit(-1), F.coalesce("n_shards", F.lit(0)) - 1))
    sources = totals.join(layout, "lang", "left").select(
        "lang", every_shard.alias("shard"), F.lit(1).alias("kind"), "source", "total", F.coalesce("n_terms", F.lit(0)).alias("n_terms"))
    rows = (
        sources.unionByName(shards.select("lang", "shard", F.lit(0).alias("kind"), "terms"), allowMissingColumns=True)
        .unionByName(counts.where("shard >= 0").select("lang", "shard", F.lit(2).alias("kind"), "source", "slots", "counts"), allowMissingColumns=True)
        .repartition("lang", "shard").sortWithinPartitions("lang", "shard", "kind", "source"))
    compared = store(rows.mapInArrow(_compare_shards, "lang string, source string, part string, item string, value bigint"), "compared-shards")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    typical = compared.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", rank).unionByName(typical)


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, data_dir, "documents"))
