"""Sequence packing: pieces of documents share fixed-length training sequences.

Only the histogram of piece lengths decides how pieces are combined. It has one entry per
possible length, however large the corpus, so the packing pattern is found in one place
and then applied to all pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm.tables import number_rows, store
from docketlake.llm.tokens import batch_slices, encode_texts
from docketlake.sources.tables import read_table

_PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def cut_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The document of each piece, and its length.

    What is left after the full pieces is cut at a half and at a quarter of ``size``. These
    fill sequences among themselves, and the short tails fill the gaps that remain,
    whatever lengths the documents have.
    """
    full, rest = np.divmod(lengths, size)
    half = np.where(rest >= size // 2, size // 2, 0)
    quarter = np.where(rest - half >= size // 4, size // 4, 0)
    pieces = np.stack([np.full(len(lengths), size), half, quarter, rest - half - quarter], axis=1)
    counts = np.where(np.arange(4) == 0, full[:, None], pieces > 0)
    return np.repeat(np.arange(len(lengths)), counts.sum(axis=1)), np.repeat(pieces.ravel(), counts.ravel())


def token_pieces(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = 1024,
                 end_id: int = 0) -> DataFrame:
    """Cut each document's token ids (closed by ``end_id``) into pieces of at most ``size``.

    A null or empty text is one piece holding the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in batch_slices(batch.column(text)):
                ids, lengths = encode_texts(tokenizer, batch.column(text).slice(a, b - a), end_id)
                doc, length = cut_lengths(lengths, size)
                at = np.cumsum(length) - length
                flat = ids.astype("<u4")
                sums = [zlib.crc32(flat[i : i + n].tobytes()) for i, n in zip(at, length)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(a, b - a).cast(pa.int64()).take(pa.array(doc)), pa.array(at - (np.cumsum(lengths) - lengths)[doc]),
                     pa.array(length), pa.array(sums, pa.int64()), pa.array(lengths[doc])],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return df.select(key, text).mapInArrow(run, _PIECE)


def pack_histogram(histogram: Mapping[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first packing of ``histogram`` (pieces per length) into ``size``.

    Lengths are placed longest first, each into the packs with the most room left, while
    it fits. Pieces that fit nowhere share new packs, as many in each as it holds. Packs of
    like content are one pattern with a count, and placing a length splits a pattern when it
    does not fill all its packs. Returns rows ``(length, rank,
    count, sequence, offset)``: the pieces of that length with ranks from ``rank`` on lie
    at ``offset`` in the sequences from ``sequence`` on, one each.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    packs: list[tuple[int, int, int]] = []  # heap of (filled, first sequence, number of sequences)
    made = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left and packs and packs[0][0] + length <= size:
            filled, sequence, count = heapq.heappop(packs)
            used = min(left, count)
            if used < count:
                heapq.heappush(packs, (filled, sequence + used, count - used))
            rows.append((length, rank, used, sequence, filled))
            if filled + length < size:
                heapq.heappush(packs, (filled + length, sequence, used))
            left -= used
            rank += used
        # The others fill new packs by themselves; the last of these may stay short.
        each = size // length
        full, over = divmod(left, each)
        for i in range(min(left, each)):
            count = full + (i < over)
            rows.append((length, rank, count, made, i * length))
            rank += count
        if full and each * length < size:
            heapq.heappush(packs, (each * length, made, full))
        if over:
            heapq.heappush(packs, (over * length, made + full, 1))
        made += full + (over > 0)
    return rows


def pack_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``size``.

    Every piece lies in one sequence, sequences have no gaps inside and hold at most
    ``size`` tokens. Repeated rows are pieces of their own; an empty table stays empty.
    """
    placed = number_rows(pieces, ["length", "doc_id", "start"])
    histogram = {r["length"]: r["n"] for r in placed.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    base = dict(zip(sorted(histogram), np.cumsum([0] + [histogram[k] for k in sorted(histogram)])))
    # Pieces are numbered by length, so each row of the pattern is one run of positions.
    runs = sorted((base[length] + rank, sequence, offset) for length, rank, _, sequence, offset in pack_histogram(histogram, size))
    first, sequence, offset = (np.array(c, np.int64) for c in zip(*runs)) if runs else (np.zeros(0, np.int64),) * 3
    kept = [c for c in placed.columns if c not in ("position", "n_rows", "sequence_id", "offset")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            at = np.searchsorted(first, position, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence[at] + position - first[at]), pa.array(offset[at])],
                [*kept, "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.select(kept).schema)
    return placed.mapInArrow(run, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, size: int = 1024) -> DataFrame:
    """Pack all documents into training sequences of ``size`` tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"), tokenizer, size)


def pack_texts(docs: DataFrame, tokenizer: str | None = None, size: int = 1024) -> DataFrame:
    """Pack the texts of ``docs`` into training sequences of ``size`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Sorting reads its input twice, so the encoded pieces are written first.
    return pack_pieces(store(token_pieces(docs, tokenizer, size=size), "token-pieces"), size)
