"""Address standardization jobs over the raw addresses and known places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators import addresses as ops
from docketlake.session import new_run_dir
from docketlake.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_addresses"), read_table(spark, data_dir, "place_names")


def split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address tokens with the trailing state and ZIP split off."""
    return ops.split_addresses(read_table(spark, data_dir, "raw_addresses"))


def match_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city of each address and the tokens before it."""
    addresses, places = _inputs(spark, data_dir)
    return ops.match_city(ops.split_addresses(addresses), places)


def assemble_street(spark: SparkSession, data_dir: str, number: str = "first") -> DataFrame:
    """The street line (house number and street words) of each address."""

    return match_city(spark, data_dir).select("addr_id", ops.assemble_street("street_tokens", number).alias("street"))


def geocoder_batches(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    """Geocoder-ready rows numbered from 0, each batch written as a headerless CSV."""
    addresses, places = _inputs(spark, data_dir)
    rows = ops.geocoder_rows(addresses, places, batch_size).checkpoint(eager=True)
    ops.write_geocoder_batches(rows, new_run_dir(spark, "geocoder_batches"))
    return rows


def standardize_addresses(spark: SparkSession, data_dir: str, batch_size: int = 1000,
                          number: str = "first") -> DataFrame:
    """Free-text addresses to geocoder-ready street, city, state and ZIP rows, all of
    them, numbered and written in batches."""
    addresses, places = _inputs(spark, data_dir)
    rows = ops.geocoder_rows(addresses, places, batch_size, number).checkpoint(eager=True)
    ops.write_geocoder_batches(rows, new_run_dir(spark, "standardize_addresses"))
    return rows
