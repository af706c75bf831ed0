"""Token counts: how many tokens each text has, without keeping the tokens."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from docketlake.llm.tokens import load_tokenizer
from docketlake.sources.tables import read_table

#: A single space between two visible characters. Neither kind of tokenizer joins what
#: stands on its two sides: a sentencepiece model puts the same mark before a text as it
#: puts for the space, and a byte-level one keeps the space with what follows.
_SAFE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


@functools.lru_cache(maxsize=4)
def _counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether a cut drops the space."""
    if path.endswith(".json"):
        tokenizer, spaced = load_tokenizer(path)
        encode = functools.partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return lambda texts: [len(e) for e in encode(texts)], spaced is None
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], True


def safe_pieces(text: str, limit: int, drop_space: bool) -> Iterator[str]:
    """Cut ``text`` into pieces of about ``limit`` bytes whose counts add up to its own.

    Where no safe boundary follows, a piece runs on until there is one.
    """
    at = 0
    if len(text) * 4 > limit:  # bytes per character are taken as even over a text
        limit = max(1, limit * len(text) // len(text.encode()))
    while len(text) - at > limit and (cut := _SAFE.search(text, at + limit)):
        yield text[at : cut.start()]
        at = cut.end() if drop_space else cut.start()
    yield text[at:]


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", count: str = "n_tokens",
                 keep_text: bool = True, piece_bytes: int = 20_000, batch_bytes: int = 1_000_000) -> DataFrame:
    """Add the number of tokens of each text under the tokenizer file ``tokenizer``.

    Texts are encoded in batches of about ``batch_bytes`` bytes, longer ones cut at
    safe boundaries, so a very long text costs no more memory than many short ones. A
    null or empty text has no tokens. All other columns are kept, the text too unless
    ``keep_text`` is false; one named ``count`` is replaced. No begin or end token is
    counted. Repeated rows are counted each, and an empty table gives an empty one.
    """
    df = df.drop(count)
    kept = [c for c in df.columns if keep_text or c != text]
    schema = StructType([*df.select(kept).schema.fields, StructField(count, LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, drop_space = _counter(tokenizer)
        for batch in batches:
            counts = [0] * batch.num_rows
            pieces, owners, size = [], [], 0

            def flush() -> None:
                for row, n in zip(owners, lengths(pieces)):
                    counts[row] += n

            for row, value in enumerate(batch.column(text)):
                for piece in safe_pieces(value.as_py() or "", piece_bytes, drop_space):
                    pieces.append(piece)
                    owners.append(row)
                    size += len(piece.encode())
                    if size >= batch_bytes:
                        flush()
                        pieces, owners, size = [], [], 0
            flush()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.int64())], [*kept, count]
            )

    return df.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                          context: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``context`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text"
    )
    counted = count_tokens(docs, tokenizer, keep_text=False)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
