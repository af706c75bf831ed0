"""Corpus stages on documents without an id and on repeated rows; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.conftest import spark  # noqa: F401


def test_rows_without_id_and_repeated_rows(spark, tmp_path):  # noqa: F811
    rng = random.Random(3)
    own = lambda: " ".join(f"{rng.getrandbits(30):x}" for _ in range(60))
    shared, item = own(), own()
    rows = [(1, f"{own()} {shared}"), (2, f"{own()} {shared}"), (None, f"{own()} {shared}"), (None, f"{own()} {item}")]
    rows += [(3, own()), (None, own())]
    rows += rows[1:3]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())

    once = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert texts(once) == sorted((i or 0, t) for i, t in set(rows))
    cut = corpus_pipeline.drop_repeated_strings(spark, docs, str(tmp_path))
    assert cut.count() == 6 and sum(shared in r.text for r in cut.collect()) == 1
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert texts(clean) == sorted((i or 0, t) for i, t in rows if item not in t)


def test_further_columns_stay_whatever_their_names(spark, tmp_path):  # noqa: F811
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "and", "a", "to"] * 30
    own = lambda: " ".join(rng.choice(words) for _ in range(80)) + ". "
    shared = own()
    texts = [own(), own() + shared, own() + shared, None, ""]
    names = ["kept", "row_key", "row", "key", "n_words", "component_id", "hits"]
    docs = spark.createDataFrame([(i, t, len(t or ""), *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)],
                                 ", ".join(["doc_id bigint, text string, n_chars bigint", *[f"{n} string" for n in names]]))
    spark.createDataFrame([("a", "no such passage")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for step in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, step, str(tmp_path))
            assert out.dtypes == docs.dtypes
            assert all(r[n] == f"{n}{r.doc_id}" for r in out.collect() for n in names)
        packed = corpus_pipeline.pack(spark, step, str(tmp_path))
        assert packed.select("doc_id").distinct().count() == (5 if step is docs else 0)
