"""Party resolution: SQL comparisons, scorer checks against brute force, and the greedy
clustering against a sequential model."""

from __future__ import annotations

import difflib
import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketlake.functions.similarity import gestalt_match, gestalt_ratio, gestalt_ratios, indel_score, indel_scores, lcs_length


def _names(spark, names):
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "ord long, party_name string")


def test_position_examples(spark):
    from docketlake.functions.names import name_position

    df = spark.createDataFrame([("oak apt",), ("",), ("é",)], "k string")
    assert [r[0] for r in df.select(name_position("k")).collect()] == [455, 0, 233 - 31]


def _dp_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abc d", max_size=30), st.text(alphabet="abc d", max_size=30))
def test_lcs_equals_dynamic_programming(a, b):
    assert lcs_length(a, b) == _dp_lcs(a, b)


def test_scorer_examples():
    assert indel_score("oak apt", "oak apts") == 93
    assert indel_score("abcd", "abdc") == 75
    assert gestalt_ratio("tide", "diet") == 0.25
    assert gestalt_ratio("diet", "tide") == 0.5
    assert gestalt_ratio("", "") == 1.0
    long_a, long_b = "ab" * 300, "ba" * 300
    assert gestalt_ratio(long_a, long_b) == difflib.SequenceMatcher(None, long_a, long_b, autojunk=False).ratio()


def test_scores_of_many_pairs_equal_single_ones():
    rnd = random.Random(5)
    pairs = []
    for _ in range(3000):
        a = "".join(rnd.choice(rnd.choice(["ab", "abcde é\U0001F600"])) for _ in range(rnd.choice([0, 1, 5, 17, 17, 17, 63, 64, 65])))
        cut = rnd.randint(0, len(a))
        pairs.append((a, rnd.choice([a[cut:] + a[:cut], a[:cut] + "x" + a[cut + 1:], a[::-1]])))
    a, b = (pd.Series(x) for x in zip(*pairs))
    assert indel_scores(a, b).tolist() == [indel_score(*p) for p in pairs]
    assert gestalt_ratios(a, b).tolist() == [gestalt_ratio(*p) for p in pairs]


def test_long_names_are_scored_exactly():
    rnd = random.Random(8)
    names = ["".join(rnd.choice("abc") for _ in range(rnd.randint(1, 12))) + " and all others" for _ in range(40)]
    pairs = [(a * rnd.randint(4, 9), b * rnd.randint(4, 9)) for a in names for b in rnd.sample(names, 5)]
    exact = [gestalt_ratio(*p) for p in pairs]
    assert [2 * gestalt_match(a, b) / len(a + b) for a, b in pairs] == exact
    a, b = (pd.Series(x) for x in zip(*pairs))
    likely = gestalt_ratios(a, b, pd.Series(0.8, index=a.index))
    assert 0 < (likely >= 0.8).sum() < len(pairs) and [r for r in likely if r >= 0.8] == [r for r in exact if r >= 0.8]


def _sequential(nodes, edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    leader = {}
    for n in sorted(nodes):
        if n in leader:
            continue
        leader[n] = n
        for m in sorted(adj.get(n, ())):
            if m not in leader:
                leader[m] = n
    return leader


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]
