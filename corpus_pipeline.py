"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the documents its predecessor kept and
returns a table; all but the last return documents again, with the columns they came with.
Every stage is written as Parquet and read back, so a lost executor costs one stage at most.

Each row is a document of its own, also one without an id or with an id that others have.
Documents without an id count as later than all others. Further columns stay as they are,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm.decontamination import find_contamination
from docketlake.llm.packing import pack_texts
from docketlake.llm.quality import measure_texts, score_quality
from docketlake.llm.simhash import near_duplicates
from docketlake.llm.suffixes import remove_repeated_strings
from docketlake.llm.tables import store, with_row_key
from docketlake.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Each whole document as ``row`` beside a key of its own, so no column name can clash."""
    return with_row_key(docs.select(F.struct("*").alias("row")), "row.doc_id", "row.text").select("row", "row_key")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select("row_key", F.col("row.text").alias("text"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    rows = _keyed(docs)
    measures = store(measure_texts(_texts(rows)).drop("text"), "text-measures")
    good = score_quality(measures).where("kept").select("row_key")
    return rows.join(good, "row_key", "left_semi").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    rows = _keyed(docs)
    first = near_duplicates(_texts(rows), "row_key").where("row_key = component_id").select("row_key")
    return rows.join(first, "row_key", "left_semi").select("row.*")


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that earlier ones have; emptied ones go."""
    rows = _keyed(docs)
    left = remove_repeated_strings(_texts(rows), "row_key", as_text=True).where("n_removed > 0").select("row_key", "kept")
    joined = rows.join(left, "row_key", "left").where("kept is null or trim(kept) <> ''")
    changed = F.col("row").withField("text", F.col("kept")).withField("n_chars", F.char_length("kept").cast(docs.schema["n_chars"].dataType))
    return joined.select(F.when(F.col("kept").isNull(), F.col("row")).otherwise(changed).alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    rows = _keyed(docs)
    hit = find_contamination(_texts(rows), read_table(spark, sf_dir, "benchmark"), "row_key").where("size(hits) > 0")
    return rows.join(hit.select("row_key"), "row_key", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_copies),
    ("repeated strings", drop_repeated_strings),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
