"""Corpus operators against plain Python versions, over small made-up documents.

The rows hold nulls, empty texts, copies, a long text, odd white space and a column whose
name an operator adds."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from docketlake.llm import decontamination, packing, passages, quality, sharding, simhash, suffixes, token_counts, token_files
from docketlake.llm.tokens import load_tokenizer
from tests.conftest import spark  # noqa: F401

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, source string, position int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Été", "straße", "naïve"]
    run = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, longer = run(70), run(400)
    texts = [None, "", " \n ", "one", "One", run(49), run(50), shared, shared, f"{run(30)} {shared}\n{run(20)}"]
    texts += [f"{shared} {run(60)}", longer, longer.replace("w1 ", "w2 "), longer, run(5000), "a " * 300, "é" * 200, "x" * 49, "x" * 400]
    return texts + [f"{longer[i * 40 : i * 40 + 900]} {run(40)}" for i in range(12)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):  # noqa: F811
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def removed(items, length, window):
    """Places in a window that starts in an earlier item too."""
    first, out = {}, {}
    for number, item in items:
        gone = np.zeros(len(item), bool)
        for i in range(len(item) - length + 1):
            if first.setdefault(window(item[i : i + length]), number) < number:
                gone[i : i + length] = True
        out[number] = gone
    return out


def test_repeated_passages_equal_brute_force(docs, texts):
    items = [(i, (t or "").encode().split()) for i, t in texts.items()]
    gone = removed(items, 50, tuple)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.remove_repeated_passages(docs).collect()}
    assert got == {i: (len(w), gone[i].sum(), b" ".join(x for x, g in zip(w, gone[i]) if not g).decode()) for i, w in items}
    assert sum(n for _, n, _ in got.values()) > 500


@pytest.mark.parametrize("shortest", [50, 7])
def test_passages_are_followed_to_their_full_length(docs, texts, shortest):
    items = [(i, (t or "").encode().split()) for i, t in texts.items()]
    want, length = dict.fromkeys(texts, 0), shortest
    while length <= max(len(w) for _, w in items):
        want.update({i: length for i, gone in removed(items, length, tuple).items() if gone.any()})
        length *= 2
    got = {r.doc_id: r.longest_repeat for r in passages.remove_repeated_passages(docs, words=shortest).collect()}
    assert got == want
    assert len(set(want.values())) > 3


@pytest.mark.parametrize("common", [1 << 16, 20])
def test_repeated_strings_equal_brute_force(docs, texts, monkeypatch, common):
    monkeypatch.setattr(suffixes, "_COMMON", common)
    items = [(i, (t or "").encode()) for i, t in texts.items()]
    gone = removed(items, 50, bytes)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeated_strings(docs).collect()}
    spans = {i: sum(1 for a, b in zip([False, *g], g) if b and not a) for i, g in gone.items()}
    assert got == {i: (len(b), gone[i].sum(), spans[i], np.frombuffer(b, np.uint8)[~gone[i]].tobytes()) for i, b in items}


@pytest.fixture(scope="module")
def one_passage(spark):  # noqa: F811
    """Documents that have one passage in common, each between words of its own (made up)."""
    rng = random.Random(8)
    own = lambda: " ".join(f"{rng.getrandbits(40):x}" for _ in range(12))
    passage = "the parties agree that this notice was served by mail and that no reply came within thirty days of it"
    return [(i, f"{own()}{rng.choice('abcdefgh')}{passage}{rng.choice('abcdefgh')}{own()}") for i in range(400)]


def test_strings_around_a_common_passage_spread_and_stay_exact(spark, one_passage, monkeypatch):  # noqa: F811
    monkeypatch.setattr(suffixes, "_COMMON", 1000)
    docs = spark.createDataFrame(one_passage, "id bigint, text string").repartition(4)
    strings = suffixes._strings(docs, suffixes._shared_seeds(docs, 50), 50)
    groups = strings.where("text is not null").groupBy("seed").agg(F.sum("count").alias("n"))
    assert groups.agg(F.max("n")).first()[0] <= 1000
    gone = removed([(i, t.encode()) for i, t in one_passage], 50, bytes)
    got = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeated_strings(docs.withColumnRenamed("id", "doc_id")).collect()}
    assert got == {i: np.frombuffer(t.encode(), np.uint8)[~gone[i]].tobytes() for i, t in one_passage}


def test_strings_travel_without_seeds_and_spans_as_single_numbers(spark, one_passage):
    docs = spark.createDataFrame(one_passage[:40], "id bigint, text string").repartition(4)
    strings = suffixes._strings(docs, suffixes._shared_seeds(docs, 50), 50)
    assert suffixes._dealt_out(strings).columns == ["place", "id", "starts", "count", "text"]
    assert suffixes._repeated(strings, 50).dtypes == [("id", "bigint"), ("span", "bigint")]
    starts, counts = np.array([0, 7, (1 << 31) - 1]), np.array([1, 64, 3], np.int32)
    assert [x.tolist() for x in suffixes._start_and_count(suffixes._span(starts, counts))] == [starts.tolist(), counts.tolist()]


@pytest.mark.parametrize("common", [1 << 16, 20])
def test_later_batches_are_compared_with_the_stored_index(docs, texts, tmp_path, monkeypatch, common):
    monkeypatch.setattr(suffixes, "_COMMON", common)
    items = [(i, (t or "").encode()) for i, t in texts.items()]
    gone = removed(items, 50, bytes)
    want = {i: np.frombuffer(b, np.uint8)[~gone[i]].tobytes() for i, b in items}
    edges = [0, 9, 13, 13, len(texts)]  # the third batch is empty
    for batch in (1, 2, 3, 4, 4):  # the last one is run again
        low, high = edges[batch - 1], edges[batch]
        part = docs.where((F.col("doc_id") >= low) & (F.col("doc_id") < high))
        # Keys need not grow from batch to batch.
        part = part.withColumn("doc_id", F.col("doc_id") - 100 * batch)
        kept = suffixes.remove_repeated_strings(part, index=f"{tmp_path}/index", batch=batch).collect()
        assert {r.doc_id + 100 * batch: bytes(r.kept) for r in kept} == {i: want[i] for i in range(low, high)}
    assert [first for first, _ in suffixes._level_paths("index", 50, 7)] == [1, 5, 7]


def test_index_levels_stay_few_and_find_the_smallest_id():
    rng, index, seen = np.random.default_rng(1), suffixes.SuffixLevels(), {}
    for batch in range(40):
        keys, ids = rng.integers(0, 3000, 100), np.full(100, batch)
        for key in keys:
            seen.setdefault(key, batch)
        assert index.scan(keys, ids).tolist() == [seen[k] for k in keys]
    assert len(index.levels) <= 8


def test_near_duplicates_equal_all_pairs(docs, texts):
    def fingerprint(text):
        w = (text or "").encode().lower().split()
        grams = [b" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.simhash % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}


def test_rows_without_an_id_link_and_are_checked(spark):  # noqa: F811
    """Only a row without an id lies between two others; fingerprints are set by hand."""
    ids = {"a": 0, "b": 0b1111, "c": 0b11111111}
    prints = spark.createDataFrame([(5, ids["a"]), (None, ids["b"]), (3, ids["c"]), (None, 0x7FFF << 40)], "doc_id bigint, simhash bigint")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "fingerprints", lambda *_: prints)
        found = simhash.near_duplicates(prints.withColumn("text", F.lit("")))
    assert sorted((r.simhash, r.component_id) for r in found.collect()) == [(0, 3), (15, 3), (255, 3), (0x7FFF << 40, None)]

    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (None, "clean"), (1, "clean"), (1, text), (1, text)], "doc_id bigint, text string")
    hits = decontamination.find_contamination(docs, spark.createDataFrame([("x", text)], "item_id string, text string"))
    assert sorted((r.doc_id or 0, decontaminated) for r in hits.collect() for decontaminated in [len(r.hits)]) == [(0, 0), (0, 21), (1, 0), (1, 21), (1, 21)]


def test_dense_buckets_keep_every_connection():
    rng = np.random.default_rng(2)
    center = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    values = np.unique([c ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(d)) for c in center for b, d in rng.integers(0, 60, (80, 2))])
    left, right = simhash._bucket_links(np.zeros(len(values), np.int64), values, 4)
    parts = {v: {v} for v in values.tolist()}
    for a, b in zip(left.tolist(), right.tolist()):
        if parts[a] is not parts[b]:
            parts[a] |= parts[b]
            for v in parts[b]:
                parts[v] = parts[a]
    assert len(left) < len(values) and len({id(p) for p in parts.values()}) == 6


def test_long_chains_become_one_component(spark):  # noqa: F811
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = simhash.connected_components(chain).collect()
    assert {r.node for r in found} == set(range(1, 301)) and {r.root for r in found} == {0}


def test_hilbert_neighbours_are_one_step_apart(spark):  # noqa: F811
    cells = spark.range(4096).selectExpr("int(id % 16) x", "int(id / 16 % 16) y", "int(id / 256) z")
    rows = cells.select("*", sharding.hilbert_index([F.col(c) for c in "xyz"], 4).alias("at")).orderBy("at").collect()
    assert [r.at for r in rows] == list(range(4096))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) + abs(a.z - b.z) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless(docs, tmp_path):
    placed = sharding.hilbert_shards(docs, ["source", "position"], "doc_id", 4)
    rows = placed.select("shard", "slot", "doc_id").collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    sharding.write_shards(placed, str(tmp_path / "shards"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).count() == len(rows)


def test_contamination_equals_brute_force(docs, texts, spark):  # noqa: F811
    items = [("a", " ".join(texts[7].split()[5:40])), ("b", "ONE"), ("b2", None), ("c", "!"), ("d", " ".join(texts[14].split()[90:96])), ("a", "x")]
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.withColumn("n_hit", decontamination.hit_words(F.col("hits"))).collect()}
    import re

    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    for number, text in texts.items():
        w, hit, names = words(text), set(), set()
        for name, item in items:
            v = words(item)
            n = min(10, len(v))
            runs = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if v else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in runs:
                    hit |= set(range(i, i + n))
                    names.add(name)
        assert got[number] == (len(w), len(hit), sorted(names)), number


def test_quality_counts_and_verdicts(docs, texts):
    rows = {r.doc_id: r for r in quality.score_quality(quality.measure_texts(docs)).collect()}
    assert len(rows) == len(texts)
    for number, text in texts.items():
        w = (text or "").encode().split()
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        inside = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 3)} if len(w) < 1000 else None
        assert rows[number].n_words == len(w) and (inside is None or rows[number].n_repeat_words == len(inside))
        assert not (rows[number].kept and rows[number].base_failed)


def test_token_files_and_counts_round_trip(docs, texts, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, folder, TOKENIZER)
    tokenizer = load_tokenizer(TOKENIZER)[0]
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    at = 0
    for row in token_files.read_token_files(docs.sparkSession, folder).orderBy("doc_id").collect():
        assert (row.start, row.tokens) == (at, ids[row.doc_id])
        at += len(row.tokens)
    counts = token_counts.count_tokens(docs, TOKENIZER, piece_bytes=50, batch_bytes=300).collect()
    assert {r.doc_id: r.n_tokens + 1 for r in counts} == {i: len(t) for i, t in ids.items()}


def test_counts_of_a_sentencepiece_model_equal_the_library(spark):  # noqa: F811
    """Texts are made up of odd characters, marks of the model itself and long stretches without a space."""
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.path.dirname(TOKENIZER), "piece_bpe_32k.model")
    rng = random.Random(3)
    parts = ["court", "Été", "▁", "▁the", "  ", "\t", "\n", "\u00a0", "<s>", "</s>", "<unk>", "漢字", "🙂", "\u200b", "e\u0301", "12,5", "\x00", "ﬁ"]
    texts = [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    texts += [None, " ", "x" * 3000, " ".join(rng.choices(parts, k=4000)), "notice of hearing " * 900]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    counted = token_counts.count_tokens(df, path, piece_bytes=200, batch_bytes=5000)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_packed_pieces_hold_every_token_once(docs, texts):
    rows = packing.pack_texts(docs, TOKENIZER, 1024).collect()
    tokenizer = load_tokenizer(TOKENIZER)[0]
    for number, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == number), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        filled = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == filled
            filled += r.length
        assert filled <= 1024


@pytest.mark.parametrize("shortest", [1, 256, 512, 768, 1024])
def test_documents_of_like_length_need_little_padding(shortest):
    lengths = np.repeat(np.arange(shortest, shortest + 256), 40)
    doc, pieces = packing.cut_lengths(lengths, 1024)
    assert pieces.min() > 0 and (np.bincount(doc, pieces) == lengths).all()
    histogram = dict(zip(*(x.tolist() for x in np.unique(pieces, return_counts=True))))
    filled, ranks = {}, dict.fromkeys(histogram, 0)
    for length, rank, count, sequence, offset in sorted(packing.pack_histogram(histogram, 1024), key=lambda r: (r[4], r[0], r[1])):
        ranks[length] += count
        for number in range(sequence, sequence + count):
            assert filled.get(number, 0) == offset
            filled[number] = offset + length
    assert ranks == histogram and max(filled.values()) <= 1024
    assert len(filled) <= 1.01 * lengths.sum() / 1024 + 1


def test_empty_tables_give_empty_results(spark):  # noqa: F811
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    results = [
        passages.remove_repeated_passages(none), suffixes.remove_repeated_strings(none), simhash.near_duplicates(none),
        sharding.hilbert_shards(none, ["source", "position"], "doc_id", 4), decontamination.find_contamination(none, items),
        quality.score_quality(quality.measure_texts(none)), packing.pack_texts(none, TOKENIZER), token_counts.count_tokens(none, TOKENIZER),
    ]
    assert [r.count() for r in results] == [0] * len(results)
