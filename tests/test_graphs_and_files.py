"""Greedy clustering of long chains, components, and compaction of many small files."""

from __future__ import annotations

import logging
import os
import random
from docketlake.operators.components import connected_components
from docketlake.sources.files import compact_json_to_orc


def _greedy(n, edges):
    later, leader = {}, {}
    for a, b in sorted(edges):
        later.setdefault(a, []).append(b)
    for a in range(n):
        if a not in leader:
            leader[a] = a
            for b in later.get(a, []):
                leader.setdefault(b, a)
    return leader


def test_components_are_named_by_their_smallest_node(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [(300 + i, 301 + i) for i in range(60)]
    root = {v: v for e in edges for v in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    linked = {v for a, b in edges if a != b for v in (a, b)}
    assert got == {v: root[v] for v in linked}


def test_many_small_json_files_become_few(spark, tmp_path):
    rows = spark.range(300).selectExpr("id", "named_struct('fee', if(id % 3 = 0, null, '$1')) AS info", "array_repeat('x', 0) AS none").repartition(60)
    rows.write.json(str(tmp_path / "day1"))
    rows.limit(5).write.json(str(tmp_path / "day2"))
    one = compact_json_to_orc(spark, str(tmp_path / "day1"), str(tmp_path / "orc1"), rows.schema, "scraped_details")
    assert len([f for f in os.listdir(tmp_path / "orc1") if f.endswith(".orc")]) <= 2
    assert sorted(one.collect()) == sorted(rows.collect())
    two = compact_json_to_orc(spark, str(tmp_path / "day2"), str(tmp_path / "orc2"), rows.schema, "scraped_details")
    assert two.count() == 5 and spark.table("scraped_details").count() == 5
    assert one.count() == 300  # who has begun on the earlier files still finds them
    spark.sql("DROP VIEW scraped_details")
