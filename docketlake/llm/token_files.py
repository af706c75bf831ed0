"""Token files for training: flat unsigned integers with 64-bit document offsets.

A data set is a folder of parts. Part files are

* ``<part>.tokens``: the token ids of its documents, one after another, as little-endian
  unsigned 16-bit integers if the vocabulary allows it, else 32-bit ones;
* ``<part>.offsets``: where each document ends in the part, as signed 64-bit integers;
* ``<part>.ids``: the document ids, as signed 64-bit integers (the smallest one: no id).

``manifest`` is a Parquet table with one row per part: its file name, item size, numbers
of documents and tokens, and ``base``, the tokens in all parts before it. ``base`` plus a
local offset is a document's place in the whole stream, so parts are written in parallel
and read through a memory map without unpacking. Files of failed or repeated task
attempts have names of their own and are in no manifest.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketlake.llm.tokens import batch_slices, encode_texts, load_tokenizer
from docketlake.session import new_run_dir
from docketlake.sources.tables import read_table

_NO_ID = np.iinfo(np.int64).min
_PART = "part int, file string, item_bytes int, n_docs bigint, n_tokens bigint"


def write_token_files(df: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 0) -> DataFrame:
    """Encode every text of ``df`` into token files in a new ``folder``; returns the manifest.

    Documents stand in ascending order of the integer ``key`` (null first; rows with one
    key in any order), each closed by ``end_id``. A null or empty text is just the end
    id. ``folder`` must be storage that all executors reach.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        width = np.dtype("<u2" if load_tokenizer(tokenizer)[0].get_vocab_size() <= 1 << 16 else "<u4")
        docs = tokens = 0
        streams = None
        for batch in batches:
            for a, b in batch_slices(batch.column(text)):
                if streams is None:
                    store.create_dir(root, recursive=True)
                    streams = [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("tokens", "offsets", "ids")]
                ids, lengths = encode_texts(tokenizer, batch.column(text).slice(a, b - a), end_id)
                keys = batch.column(key).slice(a, b - a).cast(pa.int64()).fill_null(_NO_ID)
                streams[0].write(ids.astype(width).tobytes())
                streams[1].write((tokens + np.cumsum(lengths)).astype("<i8").tobytes())
                streams[2].write(keys.to_numpy().astype("<i8").tobytes())
                docs += b - a
                tokens += len(ids)
        if streams is not None:
            for stream in streams:
                stream.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "file": [name], "item_bytes": pa.array([width.itemsize], pa.int32()),
                 "n_docs": [docs], "n_tokens": [tokens]}
            )

    ordered = df.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    parts = df.sparkSession.createDataFrame(ordered.mapInArrow(run, _PART).collect(), _PART)  # one row per part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")
    return df.sparkSession.read.parquet(f"{folder}/manifest")


def _open(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A part file as an array: memory-mapped where the storage is a mounted file system."""
    if os.path.exists(path) and os.path.getsize(path):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def _scan(spark: SparkSession, folder: str, columns: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]],
          schema: str, chunk: int = 1_000) -> DataFrame:
    """``doc_id``, ``start`` and the ``columns`` of each document, read by one task per part.

    ``columns`` gets the tokens of some documents and the places between them.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                path = f"{root}/{part['file']}"
                tokens = _open(store, f"{path}.tokens", f"<u{part['item_bytes']}")
                ends, keys = _open(store, f"{path}.offsets", "<i8"), _open(store, f"{path}.ids", "<i8")
                edges = np.append(0, ends)
                for a in range(0, len(ends), chunk):
                    edge, key = edges[a : a + chunk + 1], keys[a : a + chunk]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(key, pa.int64(), mask=np.asarray(key == _NO_ID)),
                        "start": pa.array(part["base"] + edge[:-1], pa.int64()),
                        **columns(tokens[edge[0] : edge[-1]], edge - edge[0]),
                    })

    spread = manifest.repartition(max(1, manifest.count()), "part")
    return spread.mapInArrow(run, f"doc_id bigint, start bigint, {schema}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens before it in the whole stream)
    and its ``tokens``."""

    def columns(tokens: np.ndarray, edges: np.ndarray) -> dict[str, pa.Array]:
        return {"tokens": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(tokens.astype(np.int64)))}

    return _scan(spark, folder, columns, "tokens array<bigint>")


def describe_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the checksum of the document's
    tokens as unsigned 32-bit integers. The tokens themselves do not leave the readers."""

    def columns(tokens: np.ndarray, edges: np.ndarray) -> dict[str, pa.Array]:
        flat = tokens.astype("<u4")
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        return {"n_tokens": pa.array(np.diff(edges), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}

    return _scan(spark, folder, columns, "n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and describe each document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer)
    return describe_token_files(spark, folder)
