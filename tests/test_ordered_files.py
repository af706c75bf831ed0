"""Single CSV files that many tasks write."""

from __future__ import annotations

import csv
import os

from docketlake.sources.ordered_files import write_ordered_csv


def _read(path):
    with open(path, newline="") as fh:
        return list(csv.reader(fh))


def test_many_parts_become_one_file_in_order(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("(id * 7919) % 20000 AS place", "concat('a \"b\", ', id, '\n') AS text").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_ordered_csv(rows, str(tmp_path), ["place"], titles={"place": "The Place"})
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = _read(tmp_path / "rows.csv")
    assert got[0] == ["The Place", "text"] and [int(r[0]) for r in got[1:]] == list(range(20_000))
    assert got[1][1] == 'a "b", 0\n'
    assert [f for f in os.listdir(tmp_path) if not f.endswith(".crc")] == ["rows.csv"]
    write_ordered_csv(rows.where("false"), str(tmp_path), ["place"])
    assert _read(tmp_path / "rows.csv") == [["place", "text"]]


def test_each_group_gets_a_file_and_others_stay(spark, tmp_path):
    rows = spark.createDataFrame([("a/b", 2, None), ("a/b", 1, " x "), ("c", 1, "")], "team string, n int, text string")
    write_ordered_csv(rows, str(tmp_path), ["n"], by=["team"], also=spark.createDataFrame([("none",), ("c",)], "team string"))
    assert _read(tmp_path / "team=a%2Fb" / "rows.csv") == [["n", "text"], ["1", " x "], ["2", ""]]
    assert _read(tmp_path / "team=c" / "rows.csv") == [["n", "text"], ["1", ""]]
    assert _read(tmp_path / "team=none" / "rows.csv") == [["n", "text"]]
    write_ordered_csv(rows.where("team = 'c'"), str(tmp_path), ["n"], by=["team"])
    assert len(_read(tmp_path / "team=a%2Fb" / "rows.csv")) == 3
