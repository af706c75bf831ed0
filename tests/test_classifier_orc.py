"""The party classifier's held-out quality, and the ORC round trip."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from docketlake.operators import classifier
from docketlake.plans import case_jobs
from docketlake.sources.files import compact_to_orc
from docketlake.sources.tables import read_table


def test_classifier_held_out_agreement(spark, sf_dir):
    parties = read_table(spark, sf_dir, "case_parties")
    examples = classifier.training_examples(parties)
    model = classifier.fit_entity_model(examples)
    row = classifier.held_out_agreement(model, examples).collect()[0]
    assert row.held_out_names > 50
    assert row.agreement >= 0.95
    hot = parties.where("party_type = 'plaintiff'").groupBy("party_name").count().orderBy(F.desc("count")).first()[0]
    scored = classifier.score_names(model, spark.createDataFrame([(hot,)], "party_name string")).first()
    assert scored.predicted_label == "entity"


def test_classifier_scores_every_distinct_name(spark, small_dir):
    out = case_jobs.party_entity_classifier(spark, small_dir)
    names = read_table(spark, small_dir, "case_parties").where("party_name IS NOT NULL").select("party_name").distinct()
    assert out.count() == names.count()
    assert out.where((F.col("p_entity") < 0) | (F.col("p_entity") > 1)).count() == 0


def test_orc_round_trip_keeps_every_row(spark, sf_dir):
    records = read_table(spark, sf_dir, "case_records")
    folder = compact_to_orc(records, tempfile.mkdtemp(prefix="orc-") + "/out")
    back = spark.read.orc(folder)
    assert back.schema == records.schema
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0
    assert back.count() == records.count()
