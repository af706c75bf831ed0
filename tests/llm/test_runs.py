"""Periodic runs against a brute-force search, over small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from docketlake.llm.runs import collapse_runs, find_runs, summarize_runs
from tests.conftest import spark  # noqa: F401


def brute_force(words):
    """All maximal runs, found by comparing the words for every period."""
    n, found = len(words), {}
    for p in range(1, n // 3 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def made_up(rng):
    """Words of a small alphabet with loops of all sizes, some inside others."""
    out = []
    while len(out) < rng.randrange(300):
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 40]))]
        if rng.random() < 0.3:
            unit = unit * rng.randrange(1, 12) + ["d"]
        out += unit * rng.randrange(1, 7) + unit[: rng.randrange(len(unit) + 1)]
        out += [rng.choice("abcdef") for _ in range(rng.randrange(6))]
    return out


def test_runs_equal_brute_force():
    rng = random.Random(3)
    total = 0
    for _ in range(400):
        words = made_up(rng)
        want = brute_force(words)
        got = find_runs(np.array([ord(w) for w in words], np.int64), len(words))
        assert [tuple(r) for r in got.tolist()] == want
        total += len(want)
    assert total > 400


def test_words_that_never_repeat_three_times_have_no_runs():
    """The Thue-Morse word has squares of every size, but nothing three times in a row."""
    word = np.array([i.bit_count() % 2 for i in range(1 << 14)])
    assert len(find_runs(word, len(word))) == 0


def collapsed(words):
    gone = set()
    for start, length, period in brute_force(words):
        gone.update(range(start + period, start + length))
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    out = [None, "", " \n", "one", "a " * 23, "a " * 24, "é x " * 30, "a b\tc\n" * 4000, "x y " * 12, "x y " * 12]
    return out + [" ".join(made_up(rng)) for _ in range(40)]


def test_texts_are_collapsed(spark, texts):  # noqa: F811
    rows = [(i if i % 9 else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int").repartition(3)
    for step in (docs, docs.limit(0)):
        found = collapse_runs(step)
        assert found.columns == ["doc_id", "n_words", "runs", "collapsed"]
        got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
        want = [(-1 if i is None else i, len(w), brute_force(w), collapsed(w))
                for i, w in ((i, [x.decode() for x in (t or "").encode().split()]) for i, t, _ in rows) if len(w) < 2000]
        assert [g for g in got if g[1] < 2000] == (sorted(want) if step is docs else [])
    long = [r for r in collapse_runs(docs).collect() if r.n_words == 12000]
    assert [([tuple(x) for x in r.runs], r.collapsed) for r in long] == [([(0, 12000, 3)], "a b c")]


def test_digest_names_the_run_that_repeats_most(spark):  # noqa: F811
    text = "a b " * 12 + "stop " + "c d e " * 12 + "end " + "f g h " * 12
    docs = spark.createDataFrame([(1, text), (2, "no run")], "doc_id int, text string")
    one, two = summarize_runs(collapse_runs(docs)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 0, 24, 2, 12000)
    assert one.runs_sha256 == hashlib.sha256(b"0,24,2\n25,36,3\n62,36,3\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b stop c d e end f g h").hexdigest()
    assert (two.n_runs, two.start, two.exponent_milli) == (0, None, None)
    assert two.runs_sha256 == hashlib.sha256(b"").hexdigest()
