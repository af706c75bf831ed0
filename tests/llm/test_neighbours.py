"""Nearest neighbours against a full search, over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from docketlake.llm import neighbours
from tests.conftest import spark  # noqa: F401

SCHEMA = "vec_id bigint, embedding array<float>, rank int"


def full_search(rows, count=20):
    """Ranks by exact scores, ties to the smaller id; ``rows`` are sound (id, vector) pairs."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i, v in zip(ids.tolist(), vectors):
        if i % 20 == 0:
            scores = vectors @ v
            order = np.lexsort((ids, -scores))
            out[i] = [(int(ids[k]), float(scores[k])) for k in order if ids[k] != i][:count]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_few_vectors_are_searched_exactly(spark):  # noqa: F811
    """Small whole numbers give many ties; a third of the rows are copies of one vector."""
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, 2.0, 0.0] if i % 3 == 0 else rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(400)]
    odd = [(1000, None), (1020, []), (1040, [0.0, 0.0, 0.0]), (1060, [1.0, None, 1.0]), (1080, [float("nan"), 1.0, 1.0]),
           (1100, [float("inf"), 0.0, 1.0]), (1120, [1.0, 2.0]), (None, [1.0, 1.0, 1.0])]
    sound = [(i, v) for i, v in rows if any(v)]
    df = spark.createDataFrame([(*r, 7) for r in rows + odd + rows[:50]], SCHEMA).repartition(5)
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert found(got) == full_search(sound)
    few = df.where("vec_id < 5")
    assert found(neighbours.nearest_neighbours(few, few.where("vec_id = 0"))) == {0: full_search([r for r in sound if r[0] < 5])[0]}
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).collect() == []


@pytest.mark.parametrize("lengths", [(1, 1), (0.2, 3)])
def test_learned_parts_reach_the_recall(spark, lengths):  # noqa: F811
    """Vectors around 60 centres, of one length and of very different lengths."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 24))[rng.integers(0, 60, 5000)] + rng.normal(size=(5000, 24)) / 2
    vectors *= rng.uniform(*lengths, (5000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA).repartition(5)
    got, want = found(neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"))), full_search(rows)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    exact = {(q, i): s for q, near in full_search(rows, 5000).items() for i, s in near}
    assert all(abs(exact[q, i] - s) < 1e-9 for q, near in got.items() for i, s in near)


def test_structure_saves_visits():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 8000)] + rng.normal(size=(8000, 16)) / 5
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    parts = neighbours.Partitions(vectors, 1.0, 20)
    sizes = np.bincount(parts.home(vectors)[:, 0], minlength=parts.parts)
    assert parts.parts == 15 and parts.visits <= 5
    assert sizes.max() <= 3 * len(vectors) / parts.parts


def test_best_of_many_small_blocks(monkeypatch):
    monkeypatch.setattr(neighbours, "_CELL_SCORES", 64)
    rng = np.random.default_rng(4)
    vectors, queries = rng.integers(-2, 3, (500, 4)).astype(float), rng.integers(-2, 3, (9, 4)).astype(float)
    best = neighbours._Best(np.arange(9), queries, 6)
    for at in range(0, 500, 130):
        block = vectors[at : at + 130]
        best.add(block, pa.array([[at + i, 1000 + at + i] for i in range(len(block))]))
    ids, scores = np.append(np.arange(500), np.arange(1000, 1500)), np.tile(queries @ vectors.T, 2)
    want = [[int(ids[k]) for k in np.lexsort((ids, -row))[:6]] for row in scores]
    assert [[x["vec_id"] for x in row] for row in best.batch().column("found").to_pylist()] == want
