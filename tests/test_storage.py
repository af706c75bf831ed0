"""Reading a landing area from real files: listing, headers, encodings, typed reads."""

from __future__ import annotations

import os
import tempfile

from docketlake.operators import landing as ops
from docketlake.sources.landing import first_record, list_objects, read_csv_mixed_encoding, read_csv_typed


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_first_record_handles_quotes_and_encodings():
    assert first_record(b'a,"b\nc",d\n1,2,3\n') == (["a", "b\nc", "d"], True)
    assert first_record("año,b\n".encode("latin-1")) == (["año", "b"], False)
    assert first_record("año,b\n".encode("utf-8")) == (["año", "b"], True)
    assert first_record(b"") == (None, True)
    assert first_record("\n\r\n".encode("utf-8-sig") + b'"a ""b""",c\r\n1,2') == (['a "b"', "c"], True)
    long = '"' + "x\n" * 200_000 + '",b\n1,2\n'
    assert first_record(long.encode()) == (["x\n" * 200_000, "b"], True)
    assert first_record(b'"never closed,b\n' + b"1,2\n" * 100_000) == (['"never closed', "b"], True)
    assert first_record("é".encode() * 700_001 + b",b") == (["é" * 700_001, "b"], True)


def test_listing_feeds_the_schema_checks(spark):
    # Made-up landing area for the test.
    root = tempfile.mkdtemp(prefix="landing-")
    _write(root, "landing/s1/cases/2020-01-01_extract_000.csv", b"case_number,county\nA1,Harlow\n")
    _write(root, "landing/s1/cases/2020-01-02_extract_001.csv", "case number,county\nA2,Pe\xf1a\n".encode("latin-1"))
    _write(root, "landing/s1/cases/notes.json", b"{}")
    _write(root, "landing/s1/cases/old/2019-01-01_extract_000.csv", b"case_number,county\nA0,X\n")
    os.utime(os.path.join(root, "landing/s1/cases/2020-01-01_extract_000.csv"), (1_600_000_000, 1_600_000_000))
    os.utime(os.path.join(root, "landing/s1/cases/2020-01-02_extract_001.csv"), (1_600_000_100, 1_600_000_100))
    files = list_objects(spark, root)
    got = {r.path: (r.header, r.utf8) for r in files.collect()}
    assert got["landing/s1/cases/2020-01-01_extract_000.csv"] == (["case_number", "county"], True)
    assert got["landing/s1/cases/2020-01-02_extract_001.csv"] == (["case number", "county"], False)
    assert got["landing/s1/cases/notes.json"][0] is None
    checks = {r.path: (r.strict_ok, r.staging_ok) for r in ops.check_new_schema(files).collect()}
    assert checks["landing/s1/cases/2020-01-02_extract_001.csv"] == (False, True)
    mixed = {r.directory for r in ops.audit_mixed_dirs(files).collect()}
    assert mixed == {"landing/s1/cases"}


def test_no_file_is_left_out(spark):
    root = tempfile.mkdtemp(prefix="all-")
    for name in ("a.csv", "_a.csv", ".a.csv", "deep/er/_x/b c.csv", "none.csv", "none.bin"):
        _write(root, name, b"" if "none" in name else b"id,n\n1,2\n")
    got = {r.path: (r.size_bytes, r.header, r.utf8) for r in list_objects(spark, root + "/").collect()}
    full = (9, ["id", "n"], True)
    assert got == {"a.csv": full, "_a.csv": full, ".a.csv": full, "deep/er/_x/b c.csv": full, "none.csv": (0, None, True), "none.bin": (0, None, True)}


def test_mixed_encoding_and_typed_reads(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    a = _write(root, "a.csv", 'id,name\n1,"Ana\nMaria"\n'.encode("utf-8"))
    b = _write(root, "b.csv", "id,name\n2,Pe\xf1a\n".encode("latin-1"))
    rows = read_csv_mixed_encoding(spark, [a], [b])
    got = {r.id: r.name for r in rows.collect()}
    assert got == {"1": "Ana\nMaria", "2": "Peña"}
    typed = read_csv_typed(spark, a)
    assert dict(typed.dtypes)["id"] == "int"


def test_a_late_latin1_byte_is_seen(spark):
    root = tempfile.mkdtemp(prefix="late-")
    _write(root, "a/late.csv", b"id,name\n" + b"1,x\n" * 300_000 + b"2,Pe\xf1a\n")
    assert [r.utf8 for r in list_objects(spark, root).collect()] == [False]


def test_published_cells_come_back_as_they_were(spark):
    from docketlake.sources.publishing import publish

    # Made-up landing rows for the test.
    accepted = spark.createDataFrame([("in/my data/a.csv", "in/my data"), ("in/none/b.csv", "in/none")], "path string, directory string")
    baselines = spark.createDataFrame([("in/my data", ["id", "the name"]), ("in/none", ["id"])], "directory string, baseline_header array<string>")
    cells = [["1", " outer "], ["2", ""], ["3", 'say "hi", x'], ["4"], ["5", "\\N"], ["6", "NULL"], ["7", "none"], ["", ""]]
    rows = spark.createDataFrame([("in/my data/a.csv", i + 1, c) for i, c in enumerate(cells)], "path string, line_no bigint, cells array<string>")
    tables = {r.directory: r.table_name for r in publish(spark, accepted, baselines, rows, tempfile.mkdtemp(prefix="publish-")).collect()}
    got = sorted(tuple(r) for r in spark.table(f"`{tables['in/my data']}`").select("id", "the_name").collect())
    assert got == [("", ""), ("1", " outer "), ("2", ""), ("3", 'say "hi", x'), ("4", None), ("5", "\\N"), ("6", "NULL"), ("7", "none")]
    assert spark.table(f"`{tables['in/none']}`").count() == 0
    for table in tables.values():
        spark.sql(f"DROP TABLE `{table}`")


def test_a_lone_missing_cell_is_a_record(spark):
    from docketlake.sources.publishing import publish

    accepted = spark.createDataFrame([("lone/a.csv", "lone")], "path string, directory string")
    baselines = spark.createDataFrame([("lone", ["", "id"])], "directory string, baseline_header array<string>")
    rows = spark.createDataFrame([("lone/a.csv", 2, ["0"]), ("lone/a.csv", 3, ["1", ""])], "path string, line_no bigint, cells array<string>")
    publish(spark, accepted, baselines, rows, tempfile.mkdtemp(prefix="publish-"))
    assert sorted(spark.table("src_lone").collect(), key=lambda r: r.id is None) == [("", "a.csv"), (None, "a.csv")]
    spark.sql("DROP TABLE src_lone")


def test_many_small_files_are_published_by_many_tasks(spark):
    from docketlake.sources.publishing import publish

    # Made-up landing rows for the test.
    names = [(f"many/d{i % 3}/{i}.csv", f"many/d{i % 3}") for i in range(30)]
    accepted = spark.createDataFrame(names, "path string, directory string").coalesce(1)
    baselines = spark.createDataFrame([(f"many/d{i}", ["id"]) for i in range(3)], "directory string, baseline_header array<string>")
    rows = spark.createDataFrame([(p, n, [str(n)]) for p, _ in names for n in (2, 3)], "path string, line_no bigint, cells array<string>").coalesce(1)
    out = tempfile.mkdtemp(prefix="publish-")
    publish(spark, accepted, baselines, rows, out)
    files = [name for _, _, found in os.walk(f"{out}/production") for name in found if name.startswith("part-")]
    assert len(files) == 30 and len({name.split("-")[1] for name in files}) > 5
    for i in range(3):
        assert spark.table(f"src_many_d{i}").count() == 20
        spark.sql(f"DROP TABLE src_many_d{i}")


def test_local_files_are_published_without_hadoop_and_replaced_whole(spark):
    from docketlake.sources.publishing import publish

    # Made-up landing rows for the test, with file names that Spark writes in another way.
    out, odd = tempfile.mkdtemp(prefix="publish-"), "it's 100%=[a]:#1 é\\.csv"
    baselines = spark.createDataFrame([("again", ["id"])], "directory string, baseline_header array<string>")

    def land(files):
        accepted = spark.createDataFrame([(f"again/{f}", "again") for f in files], "path string, directory string")
        rows = spark.createDataFrame([(f"again/{f}", i + 2, [v]) for f, ids in files.items() for i, v in enumerate(ids)],
                                     "path string, line_no bigint, cells array<string>")
        publish(spark, accepted, baselines, rows, out)
        return sorted(tuple(r) for r in spark.table("src_again").collect())

    assert land({odd: ["1", "2"], "b.csv": ["3"]}) == [("1", odd), ("2", odd), ("3", "b.csv")]
    # Hadoop keeps a checksum file beside each file that it writes to a local folder.
    assert not [name for _, _, found in os.walk(f"{out}/production") for name in found if name.endswith(".crc")]
    assert land({odd: ["4"], "c.csv": ["5"]}) == [("3", "b.csv"), ("4", odd), ("5", "c.csv")]
    spark.sql("DROP TABLE src_again")
