"""Uploaded files ingested as they arrive. All files are made up for the tests."""

from __future__ import annotations

import os

from docketlake.streaming import jobs


def _land(root, path, content: bytes, second: int):
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as fh:
        fh.write(content)
    os.utime(target, (1_600_000_000 + second,) * 2)


def _ingest(spark, root, out):
    stream = jobs.upload_stream(spark, root, max_files_per_trigger=2)
    jobs.stream_uploads(stream, out, f"{out}/checkpoint").awaitTermination()
    return sorted((r.path, r.line_no, list(r.columns), list(r.cells)) for r in jobs.uploaded_records(spark, out).collect())


def test_files_are_published_once_over_restarts(spark, tmp_path):
    root, out = str(tmp_path / "uploads"), str(tmp_path / "out")
    _land(root, "a/b-c/1.csv", b"id,the name\n1,\\N\n2,\"x\r\ny\"\n", 1)
    _land(root, "a/b-c/2.csv", b"other\n1\n", 2)
    first = [("a/b-c/1.csv", 2, ["id", "the_name"], ["1", "\\N"]), ("a/b-c/1.csv", 3, ["id", "the_name"], ["2", "x y"])]
    assert _ingest(spark, root, out) == first
    # The next directory would have the same table name, and its file the same name.
    _land(root, "a/b_c/1.csv", b"id,the name\n9,\n", 3)
    _land(root, "a/b_c/notes.txt", b"no table", 4)
    _land(root, "a/b_c/wide.csv", b"id\n1,2\n", 5)
    _land(root, "a/b_c/only.csv", "id,the name\n".encode("utf-8-sig"), 6)
    _land(root, "a/b-c/3.csv", b"id,the name\n3,NULL\n", 7)
    for _ in range(2):
        assert _ingest(spark, root, out) == sorted([*first, ("a/b_c/1.csv", 2, ["id", "the_name"], ["9", ""])])
    reasons = {r.path: r.reason for r in spark.read.parquet(f"{out}/rejections").collect()}
    assert reasons == {"a/b-c/2.csv": "schema mismatch", "a/b-c/3.csv": "inconsistent directory", "a/b_c/notes.txt": "not csv",
                       "a/b_c/wide.csv": "no header or a record longer than it"}
    tables = {r.directory: r.table_name for r in spark.read.parquet(f"{out}/table_register").collect()}
    assert tables["a/b-c"] == "src_a_b_c" and tables["a/b_c"].startswith("src_a_b_c_")
    assert sorted(map(tuple, spark.table("src_a_b_c").collect())) == [("1", "\\N", "1.csv"), ("2", "x y", "1.csv")]
    assert [tuple(r) for r in spark.table(tables["a/b_c"]).collect()] == [("9", "", "1.csv")]
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {tables['a/b_c']}").collect()}
    assert parts == {"source_file=1.csv", "source_file=only.csv"}
    for table in tables.values():
        spark.sql(f"DROP TABLE {table}")


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "out")
    files = [("up/a/1.csv", 1, bytearray(b"id\n1\n")), ("up/a/0.csv", 0, bytearray())]
    batch = spark.createDataFrame(files, "path string, t int, content binary").selectExpr(
        "path", "timestamp_seconds(t) AS modified", "content")
    for batch_id in (0, 0):
        jobs.ingest_uploads(batch, batch_id, out)
    assert [(r.path, r.line_no, list(r.cells)) for r in jobs.uploaded_records(spark, out).collect()] == [("up/a/1.csv", 2, ["1"])]
    assert [(r.path, r.reason) for r in spark.read.parquet(f"{out}/rejections").collect()] == [("up/a/0.csv", "no header or a record longer than it")]
    assert [tuple(r) for r in spark.table("src_up_a").collect()] == [("1", "1.csv")]
    spark.sql("DROP TABLE src_up_a")
