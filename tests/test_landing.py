"""Landing checks against DuckDB, the header-check scenarios, and the validated ingest."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from docketlake.operators import landing as ops


HEADER = ["year", "county", "case_category", "case_type", "case_type_code", "variable", "value"]
SCHEMA = "path string, modified timestamp, size_bytes long, header array<string>, utf8 boolean"


def _file(path, day, header, utf8=True):
    return (path, dt.datetime(2021, 1, day), 10, header, utf8)


def test_header_check_scenarios(spark):
    files = spark.createDataFrame([
        _file("t/aligned_schema/a.csv", 1, HEADER),
        _file("t/aligned_schema/b.csv", 2, HEADER),
        _file("t/misaligned_schema/a.csv", 1, HEADER),
        _file("t/misaligned_schema/fake_data_misaligned_schema.csv", 3, ["year", "county", "case type"]),
        _file("t/spaced/a.csv", 1, ["case type", "county"]),
        _file("t/spaced/b.csv", 2, ["case_type", "county"]),
        _file("t/tied/b.csv", 1, ["x"]),
        _file("t/tied/a.csv", 1, ["y"]),
        _file("t/empty/readme.txt", 1, None),
        _file("t/mixed/a.csv", 1, HEADER),
        _file("t/mixed/sub/a.csv", 1, HEADER, utf8=False),
    ], SCHEMA)
    base = {r.directory: r.baseline_header for r in ops.oldest_schema(files).collect()}
    assert base["t/misaligned_schema"] == HEADER
    assert base["t/tied"] == ["y"]
    assert "t/empty" not in base
    checks = {r.path: (r.strict_ok, r.staging_ok) for r in ops.check_new_schema(files).collect()}
    assert checks["t/misaligned_schema/fake_data_misaligned_schema.csv"] == (False, False)
    assert checks["t/aligned_schema/b.csv"] == (True, True)
    assert checks["t/spaced/b.csv"] == (False, True)
    dev = {r.directory: r.deviants for r in ops.deviant_files(files).collect()}
    assert dev["t/misaligned_schema"] == ["t/misaligned_schema/fake_data_misaligned_schema.csv"]
    assert dev["t/aligned_schema"] == []
    verdict = {r.path: r.reason for r in ops.ingest_verdicts(files).collect()}
    assert verdict["t/empty/readme.txt"] == "not csv"
    assert verdict["t/misaligned_schema/fake_data_misaligned_schema.csv"] == "schema mismatch"
    assert verdict["t/misaligned_schema/a.csv"] == "inconsistent directory"
    # b differs only by spaces, so it passes; it is a raw deviant, so it blocks a.
    assert verdict["t/spaced/b.csv"] is None
    assert verdict["t/spaced/a.csv"] == "inconsistent directory"
    arrival = {r.path: r.reason for r in ops.ingest_verdicts(files, arrival_order=True).collect()}
    assert arrival["t/misaligned_schema/a.csv"] is None
    assert arrival["t/spaced/a.csv"] is None and arrival["t/spaced/b.csv"] is None
    mixed = {r.directory: r.direct_files for r in ops.audit_mixed_dirs(files).collect()}
    assert mixed == {"t/mixed": 1}
    issues = {(r.path, r.issue) for r in ops.lake_audit(files, excluded=["t/aligned"]).collect()}
    assert ("t/mixed/sub/a.csv", "not utf8") in issues and ("t/mixed", "mixed directory") in issues
    assert not any(p.startswith("t/aligned") for p, _ in issues)


def test_line_breaks_and_index_columns(spark):
    rows = spark.createDataFrame([("f.csv", 2, ["a\r\nb", "c\nd", "e\rf", None])], "path string, line_no long, cells array<string>")
    assert ops.clean_line_breaks(rows).collect()[0].cells == ["a b", "c d", "ef", None]
    files = spark.createDataFrame([_file("d/x.csv", 1, ["Unnamed: 0", "a b"]), _file("d/y.csv", 2, ["", "c"]),
                                   _file("d/z.csv", 3, ["q", "Unnamed: 0"])], SCHEMA)
    got = {r.path: (r.columns, r.dropped_index) for r in ops.sanitize_columns(files).collect()}
    assert got == {"d/x.csv": (["a_b"], True), "d/y.csv": (["c"], True), "d/z.csv": (["q", "Unnamed:_0"], False)}
