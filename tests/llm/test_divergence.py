"""The audit of sources and its perfect hashes against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from docketlake.llm import divergence
from docketlake.llm.perfect_hash import PerfectHashes, hash_shard, term_hashes
from tests.conftest import spark  # noqa: F401


def plain_audit(rows, top=200):
    docs = [(text or "", lang or "", source or "") for text, lang, source in rows]
    small = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small(text)) for text, _, _ in docs]
    out = set()
    for lang in {d[1] for d in docs}:
        mine = [(w, d[2]) for w, d in zip(words, docs) if d[1] == lang]
        seen = Counter(t for w, _ in mine for t in set(w))
        kept = sorted(t for t, n in seen.items() if n >= 3)
        counts = defaultdict(Counter)
        for w, source in mine:
            counts[source].update(t for t in w if seen[t] >= 3)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        shares, overall = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        for a, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), b.encode()) for b, q in shares.items() if a != b]
            typical = [(-((p[t] - overall[t]) ** 2 // overall[t]), t.encode()) for t in kept if counts[a][t] and p[t] > overall[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                out |= {(lang, a, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def made_up_rows():
    rng = random.Random(6)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100]}" for i in range(600)] + ["Été", "STRASSE", "日本"]
    rows = []
    for i in range(260):
        source = f"s{rng.randrange(4)}"
        pool = words[: 200 + 130 * int(source[1])]
        rows.append((" ".join(rng.choice(pool) for _ in range(rng.randrange(60))) + rng.choice(["", ". ", "1a2b"]), rng.choice(["en", "de", None]), source))
    return rows + [(None, "en", "s0"), ("", "xx", "only"), ("a b", "yy", "one"), ("c", "yy", None), ("a", "en", "quiet"), *rows[:5], ("long " * 5000, "en", "s1")]


@pytest.mark.parametrize("pass_terms, counter_bytes, top", [(2 << 20, 128 << 20, 200), (128, 4096, 7)])
def test_audit_equals_plain_python(spark, monkeypatch, pass_terms, counter_bytes, top):  # noqa: F811
    """The second case needs several passes and has little room for counters."""
    monkeypatch.setattr(divergence, "_SHARD_TERMS", 64)
    monkeypatch.setattr(divergence, "_PASS_TERMS", pass_terms)
    monkeypatch.setattr(divergence, "_COUNTER_BYTES", counter_bytes)
    monkeypatch.setattr(divergence, "TOP_TERMS", top)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, shard int").repartition(4)
    got = [tuple(r) for r in divergence.audit_sources(docs).collect()]
    want = plain_audit(rows, top)
    assert len(got) == len(set(got)) and set(got) == want
    assert {r[2] for r in want} == {"pair", "term"}


def test_audit_of_nothing(spark):  # noqa: F811
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.audit_sources(docs).collect() == []


def test_perfect_hashes_have_no_gaps_and_know_their_terms():
    rng = random.Random(2)
    terms = sorted({f"t{rng.getrandbits(30)}" for _ in range(5000)})
    hashes = term_hashes(pa.array(terms))
    shard = (hashes >> np.uint64(1)) % np.uint64(3)
    shards = []
    for i in range(3):
        mine = np.flatnonzero(shard == i)
        order, sizes, words = hash_shard(hashes[mine])
        shards.append((sizes, words.tobytes(), [terms[k] for k in mine[order]]))
    index = PerfectHashes({"en": (0, 3)}, 0, shards)
    assert sorted(index.find("en", pa.array(terms)).tolist()) == list(range(len(terms)))
    assert set(index.find("en", pa.array([f"u{i}" for i in range(5000)])).tolist()) == {-1}
    assert index.find("de", pa.array(terms[:2])).tolist() == [-1, -1]


def test_terms_with_equal_hashes_keep_slots_of_their_own(monkeypatch):
    """Real 64-bit collisions are rare, so the hashes are set to collide here."""
    terms = ["a", "b", "c", "d"]
    monkeypatch.setattr("docketlake.llm.perfect_hash.term_hashes", lambda t: np.array([7 if x.as_py() in (b"a", b"b") else 9 for x in t], np.uint64))
    order, sizes, words = hash_shard(np.array([7, 7, 9, 11], np.uint64)[:3])
    index = PerfectHashes({"en": (0, 1)}, 0, [(sizes, words.tobytes(), [terms[i] for i in order])])
    assert sorted(index.find("en", pa.array(terms[:3])).tolist()) == [0, 1, 2]
    assert index.find("en", pa.array(["d"])).tolist() == [-1]
