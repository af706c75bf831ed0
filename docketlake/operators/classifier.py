"""Business-or-person classifier for party names, trained on confidently labelled parties.

A Spark ML pipeline: name words (runs of letters) and character trigrams are hashed into
two sparse vectors and fed to a multinomial naive Bayes model. Training is one
aggregation pass over the examples (no iterations), so it scales linearly with the data;
scoring and the held-out check are plain distributed transforms. The model is small: two
hashed vocabularies of per-class counts.
The held-out fifth is chosen by a hash of the name, independent of the labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_TRAINING_SCORE = 0.9
HOLDOUT_BUCKETS = 5


def _words(name: Column) -> Column:
    return F.regexp_extract_all(F.lower(name), F.lit(r"(\p{L}+)"), 1)


def _trigrams(name: Column) -> Column:
    padded = F.concat(F.lit(" "), F.regexp_replace(F.lower(name), r"\s+", " "), F.lit(" "))
    chars = F.split(padded, "")
    starts = F.sequence(F.lit(1), F.greatest(F.size(chars) - 2, F.lit(1)))
    return F.transform(starts, lambda i: F.array_join(F.slice(chars, i, 3), ""))


def name_features(names: DataFrame, name_col: str = "party_name") -> DataFrame:
    """Adds ``words`` and ``trigrams`` token arrays for the pipeline."""
    c = F.col(name_col)
    return names.withColumn("words", _words(c)).withColumn("trigrams", _trigrams(c))


def training_examples(parties: DataFrame, min_score: float = MIN_TRAINING_SCORE) -> DataFrame:
    """Distinct ``(party_name, label)`` from confidently labelled rows: 1 entity, 0 person,
    with a label-independent held-out flag on a fifth of the names."""
    rows = parties.where(
        F.col("party_name").isNotNull() & F.col("party_label").isin("entity", "person")
        & (F.col("party_label_score") >= min_score)
    ).select("party_name", (F.col("party_label") == "entity").cast("double").alias("label")).distinct()
    return rows.withColumn("held_out", F.pmod(F.xxhash64("party_name"), F.lit(HOLDOUT_BUCKETS)) == 0)


def entity_pipeline(num_features: int = 1 << 16) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="word_tf", numFeatures=num_features, binary=True),
        HashingTF(inputCol="trigrams", outputCol="gram_tf", numFeatures=num_features, binary=True),
        VectorAssembler(inputCols=["word_tf", "gram_tf"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])


def fit_entity_model(examples: DataFrame) -> PipelineModel:
    """Fit on the examples that are not held out.

    The examples are spread over the session's shuffle partitions first, so featurizing
    and counting run in parallel even when the examples arrive in a few partitions.
    """
    parts = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    train = name_features(examples.where(~F.col("held_out"))).repartition(parts)
    return entity_pipeline().fit(train)


def score_names(model: PipelineModel, names: DataFrame) -> DataFrame:
    """``(party_name, p_entity, predicted_label)`` for each row of ``names``."""
    scored = model.transform(name_features(names))
    p = vector_to_array("probability")[1]
    return scored.select(
        "party_name", p.alias("p_entity"),
        F.when(p >= 0.5, F.lit("entity")).otherwise(F.lit("person")).alias("predicted_label"),
    )


def held_out_agreement(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """One row: held-out names, how many the model labels as stored, and the share.

    Each distinct held-out name is scored once; a name stored with both labels agrees
    when the prediction matches either.
    """
    held = examples.where(F.col("held_out"))
    scored = score_names(model, held.select("party_name").distinct()).join(held, "party_name")
    agree = F.col("predicted_label") == F.when(F.col("label") == 1.0, "entity").otherwise("person")
    per_name = scored.groupBy("party_name").agg(F.bool_or(agree).cast("int").alias("agree"))
    return per_name.agg(
        F.count(F.lit(1)).alias("held_out_names"),
        F.sum("agree").alias("agreeing"),
        F.avg("agree").alias("agreement"),
    )


def distinct_names(parties: DataFrame) -> DataFrame:
    return parties.where(F.col("party_name").isNotNull()).select("party_name").distinct()
