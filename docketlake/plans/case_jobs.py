"""Jobs over the case tables: each reads the tables it needs from a data folder and
returns the result DataFrame, writing outputs where the job publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators import cases as ops
from docketlake.operators import evictions as eviction_ops
from docketlake.sources.tables import read_table


def dedupe_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every case: its latest scrape."""
    return ops.latest_cases(read_table(spark, data_dir, "court_cases"))


def classify_cases(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Per case, commercial or not and certain or not, from its defendants' labels."""
    return ops.classify_cases(read_table(spark, data_dir, "case_parties"), threshold)


def ordered_party_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case and party type, party names, labels and scores as arrays in party order."""
    return ops.ordered_party_arrays(read_table(spark, data_dir, "case_parties"))


def case_attorney_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case, last hearing result and parsed attorney fees of its latest record."""
    return ops.case_attorney_fees(read_table(spark, data_dir, "court_cases"), read_table(spark, data_dir, "case_records"))


def case_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case, counsel on each side and whether the case is closed."""
    return ops.case_flags(
        read_table(spark, data_dir, "court_cases"),
        read_table(spark, data_dir, "case_parties"),
        read_table(spark, data_dir, "case_records"),
    )


def label_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct party name labelled entity or person by commercial terms."""
    return ops.label_parties(read_table(spark, data_dir, "case_parties"))


def approx_distinct_defendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct defendant names per county and filing year."""
    return ops.approx_distinct_defendants(read_table(spark, data_dir, "court_cases"), read_table(spark, data_dir, "case_parties"))


def default_judgment_fees(spark: SparkSession, data_dir: str, state: str = "VA", year: int = 2022) -> DataFrame:
    """Residential default-judgment evictions with positive attorney fees, saved as a
    catalog table ``default_judgment_fees`` under a fresh run folder."""
    from docketlake.session import new_run_dir
    from docketlake.sources.sinks import save_table

    result = ops.default_judgment_fees(
        read_table(spark, data_dir, "court_cases"),
        read_table(spark, data_dir, "case_parties"),
        read_table(spark, data_dir, "case_records"),
        state=state,
        year=year,
    )
    path = new_run_dir(spark, "default_judgment_fees") + "/table"
    return save_table(spark, result, "default_judgment_fees", path)


def party_entity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct party name scored as business or person by a model trained on
    confidently labelled parties.

    The fitted model is saved under a fresh run folder, with the held-out agreement as a
    one-row Parquet table next to it; the agreement is also logged.
    """
    import logging

    from docketlake.operators import classifier
    from docketlake.session import new_run_dir

    parties = read_table(spark, data_dir, "case_parties")
    examples = classifier.training_examples(parties).checkpoint(eager=True)
    model = classifier.fit_entity_model(examples)
    run = new_run_dir(spark, "party_entity_classifier")
    model.write().overwrite().save(f"{run}/model")
    agreement = classifier.held_out_agreement(model, examples)
    agreement.write.parquet(f"{run}/held_out_agreement")
    row = spark.read.parquet(f"{run}/held_out_agreement").collect()[0]
    logging.getLogger(__name__).info("held-out agreement %.4f over %d names", row["agreement"] or 0.0, row["held_out_names"])
    return classifier.score_names(model, classifier.distinct_names(parties))


def compact_records_to_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unstandardized records rewritten as ORC (nested schema kept), read back. Each call
    replaces the output of the one before."""
    from docketlake.session import output_root
    from docketlake.sources.files import compact_to_orc

    folder = output_root(spark) + "/compact_records_to_orc"
    compact_to_orc(read_table(spark, data_dir, "case_records"), folder, replace=True)
    return spark.read.orc(folder)


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status of each case with the time span in which it was the known one."""
    return ops.case_status_history(read_table(spark, data_dir, "court_cases"))


def eviction_debt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people owe after being evicted, per state, county and disposal year."""
    return ops.eviction_debt_summary(
        read_table(spark, data_dir, "court_cases"),
        read_table(spark, data_dir, "case_parties"),
        read_table(spark, data_dir, "case_records"),
    )


def repeat_eviction_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landlords who file against the same tenant again and again."""
    return eviction_ops.repeat_filings(read_table(spark, data_dir, "court_cases"), read_table(spark, data_dir, "case_parties"))


def eviction_hearing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon evictions are heard and how often tenants lose by default, per county and year."""
    return eviction_ops.hearing_summary(read_table(spark, data_dir, "court_cases"), read_table(spark, data_dir, "case_records"))
