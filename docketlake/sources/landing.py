"""Reading a landing area of CSV files from storage.

``list_objects`` builds the object listing the landing checks run on (path, modified,
size, first CSV record, UTF-8 or not) straight from storage. Folders are listed and files
decoded on the executors, so neither file names nor contents travel to the driver.
``read_csv_all_string`` reads files as all-string columns, each in its own encoding.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketlake.operators import landing as landing_ops
from docketlake.session import checkpoint_dir

_CHUNK_BYTES = 1 << 20

#: One CSV cell with what ends it: a quoted part and what follows it, or plain text.
_CELL = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"([^,\n]*)|([^,\n]*))(,|\n|\Z)')


def parse_csv(text: str) -> Iterator[list[str]]:
    """Records of a CSV text.

    Commas separate cells and LF or CR LF ends a record. In a double-quoted cell commas and
    line breaks are text and a doubled quote is one quote; a quote that is never closed is
    text. Backslashes are text. Empty lines are skipped.
    """
    cells: list[str] = []
    at = 0
    while at < len(text) or cells:
        quoted, rest, plain, end = (match := _CELL.match(text, at)).groups()
        at = match.end()
        tail = plain if quoted is None else rest
        if end == "\n" and tail.endswith("\r"):
            tail = tail[:-1]
        cells.append(tail if quoted is None else quoted.replace('""', '"') + tail)
        if end != ",":
            if len(cells) > 1 or quoted is not None or tail:
                yield cells
            cells = []


def decode_file(content: bytes) -> str:
    """Text of a file: UTF-8 if all its bytes are, else Latin-1; a leading UTF-8 mark is dropped."""
    content = content.removeprefix(b"\xef\xbb\xbf")
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1")


def csv_records(objects: DataFrame, batch_rows: int = 10_000) -> DataFrame:
    """``(path, line_no, cells)`` of every record of the CSV files in ``objects``, whose
    ``content`` holds whole files; the header is record 1."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                records = enumerate(parse_csv(decode_file(bytes(content))), 1)
                while chunk := list(islice(records, batch_rows)):
                    yield pd.DataFrame([(path, n, cells) for n, cells in chunk], columns=["path", "line_no", "cells"])

    return objects.select("path", "content").mapInPandas(parse, "path string, line_no long, cells array<string>")


def read_objects(objects: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse uploaded files once and tell the sound ones from those that cannot be read.

    ``objects`` holds ``(path, modified, content)``. Returns the records of the CSV files,
    kept in ``folder``; the files to be judged, ``(path, modified, header)``; and a verdict for
    each CSV without a header, or with a record longer than its header.
    """
    csv_records(objects.where(landing_ops.is_csv("path"))).write.mode("overwrite").parquet(folder)
    records = objects.sparkSession.read.parquet(folder)
    shapes = records.groupBy("path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("cells"))).alias("header"), F.max(F.size("cells")).alias("widest"))
    files = objects.select("path", "modified").join(shapes, "path", "left")
    bad = landing_ops.is_csv("path") & (F.col("header").isNull() | (F.col("widest") > F.size("header")))
    unreadable = files.where(bad).select(
        "path", landing_ops.directory_of("path").alias("directory"), F.lit(False).alias("accepted"),
        F.lit(landing_ops.UNREADABLE).alias("reason"))
    return records, files.where(~bad).drop("widest"), unreadable


def first_record(content: bytes | BinaryIO) -> tuple[list[str] | None, bool]:
    """First CSV record of a file that is not an empty line, read as ``parse_csv`` does, and
    whether all of the file is UTF-8.

    The file is read in chunks. Only a first record with a quote that is never closed needs
    all of it at once.
    """
    file = io.BytesIO(content) if isinstance(content, bytes) else content
    utf8, decoder = True, codecs.getincrementaldecoder("utf-8")()
    try:
        while chunk := file.read(_CHUNK_BYTES):
            decoder.decode(chunk)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        utf8 = False
    size = _CHUNK_BYTES // 16
    while True:
        file.seek(0)
        start = file.read(size)
        text = start.removeprefix(b"\xef\xbb\xbf").decode("utf-8" if utf8 else "latin-1", "ignore")
        record = next(parse_csv(text), None)
        # A record that another quote and line end could change goes on behind this chunk.
        if len(start) < size or (record is not None and record == next(parse_csv(text + '"\n'))):
            return record, utf8
        size *= 4


def _open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path, and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _list_folders(root: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, base = _open_storage(root)
        for batch in batches:
            for folder in batch["path"]:
                found = storage.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pd.DataFrame({
                    "path": [f"{folder}/{f.base_name}".lstrip("/") for f in found],
                    "folder": [f.type == fs.FileType.Directory for f in found],
                    "modified": pd.Series([f.mtime for f in found], dtype="datetime64[us, UTC]"),
                    "size_bytes": pd.Series([f.size or 0 for f in found], dtype="int64"),
                })

    return run


def _read_heads(root: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, base = _open_storage(root)
        for batch in batches:
            headers, flags = [], []
            for path in batch["path"]:
                with storage.open_input_file(f"{base}/{path}") as file:
                    header, utf8 = first_record(file)
                headers.append(header if path.endswith(landing_ops.CSV_SUFFIX) else None)
                flags.append(utf8)
            yield batch.assign(header=headers, utf8=flags)

    return run


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """``(path, modified, size_bytes, header, utf8)`` for every file under ``root``, none left out:
    empty files and names that start with '_' or '.' count too.

    Paths are relative to ``root``. Folders are listed level by level, each level spread over
    tasks. Each file is decoded as a whole, in chunks, because one late byte can tell Latin-1
    from UTF-8; ``header`` is null for files that are no CSV or have no record. Tasks open the
    files themselves: local or mounted folders, S3, Google Cloud Storage or HDFS.
    """
    checkpoint_dir(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    base = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    folders, files = spark.createDataFrame([("",)], "path string"), None
    while files is None or not folders.isEmpty():
        listed = folders.repartition("path").mapInPandas(
            _list_folders(base), "path string, folder boolean, modified timestamp, size_bytes bigint").checkpoint()
        here = listed.where("not folder").drop("folder")
        files = here if files is None else files.unionByName(here)
        folders = listed.where("folder").select("path")
    return files.repartition("path").mapInPandas(
        _read_heads(base), "path string, modified timestamp, size_bytes bigint, header array<string>, utf8 boolean")


def relative_path(path: str, root: str) -> Column:
    """The part of a full path behind the folder ``root``."""
    base = root.rstrip("/").split("://")[-1].lstrip("/") + "/"
    return F.regexp_replace(path, r"^.*?" + _escape(base), "")


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)


def read_csv_all_string(spark: SparkSession, paths: Sequence[str], encoding: str = "UTF-8") -> DataFrame:
    """Headered CSV files as all-string columns in one encoding, with their source path.

    Quoted cells may hold line breaks. Files are grouped by the caller so that every
    path shares one header and one encoding.
    """
    return (
        spark.read.option("header", "true").option("inferSchema", "false").option("multiLine", "true")
        .option("escape", '"').option("encoding", encoding).csv(list(paths))
        .withColumn("source_path", F.col("_metadata.file_path"))
    )


def read_csv_mixed_encoding(spark: SparkSession, utf8_paths: Sequence[str], latin1_paths: Sequence[str]) -> DataFrame:
    """All-string rows of files with the same header, UTF-8 ones and Latin-1 ones read
    each in their own encoding and combined by column name."""
    parts = []
    if utf8_paths:
        parts.append(read_csv_all_string(spark, utf8_paths, "UTF-8"))
    if latin1_paths:
        parts.append(read_csv_all_string(spark, latin1_paths, "ISO-8859-1"))
    if not parts:
        raise ValueError("no files to read")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A headered CSV folder or file with an explicit schema, or inferred types if none."""
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)
