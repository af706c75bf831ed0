"""Results do not depend on how the input happens to be partitioned."""

from __future__ import annotations

import os

import pytest

from docketlake.operators import addresses as address_ops
from docketlake.operators import cases as case_ops
from docketlake.sources.tables import read_table
from tests.conftest import rows_of_spark


def _shapes(df):
    # One partition and two different round-robin spreads.
    return [df.coalesce(1), df.repartition(13), df.repartition(7)]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _same_for_all(make, frames):
    results = [rows_of_spark(make(f)) for f in frames]
    assert all(r == results[0] for r in results[1:])
    return results[0]


def test_latest_cases_and_arrays(spark, odd_dir):
    cases = read_table(spark, odd_dir, "court_cases")
    _same_for_all(case_ops.latest_cases, _shapes(cases))
    parties = read_table(spark, odd_dir, "case_parties")
    _same_for_all(case_ops.ordered_party_arrays, _shapes(parties))


def test_geocoder_ids(spark, odd_dir):
    addresses = read_table(spark, odd_dir, "raw_addresses")
    places = read_table(spark, odd_dir, "place_names")
    _same_for_all(lambda a: address_ops.geocoder_rows(a, places, batch_size=50), _shapes(addresses))
