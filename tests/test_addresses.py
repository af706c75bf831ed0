"""Address standardization against DuckDB and against a plain-Python model of the rules."""

from __future__ import annotations

import os
import re

import pytest

from docketlake.operators import addresses as ops
from docketlake.plans import address_jobs
from tests.conftest import assert_same, duck

TOKEN = re.compile(r"[#&]|[^\s,;#&]+")


def model(address, places, number="first"):
    tokens = TOKEN.findall(address)
    if len(tokens) < 3:
        return [], "", "", "", [], ""
    rest, state, zip_ = tokens[:-2], tokens[-2], tokens[-1]
    if state in places:
        city, k = "", 0
        for n in range(len(rest), 0, -1):
            sfx = " ".join(rest[-n:]).replace("(", "").replace(")", "")
            if sfx and any(sfx.lower() in c for c in places[state]):
                city, k = sfx, n
                break
    else:
        city, k = (rest[-1], 1) if rest else ("", 0)
    street_tokens = rest[: len(rest) - k]
    num, words = None, []
    for t in street_tokens:
        if re.fullmatch(r"[0-9]+", t):
            num = t if (number == "last" or num is None) else num
        elif re.search(r"[^\W\d_]", t):
            words.append(t)
        else:
            break
    street = f"{num} {' '.join(words)}" if num is not None and words else ""
    return rest, state, zip_, city, street_tokens, street


def _places(con):
    places = {}
    for s, c in con.sql("SELECT state, city FROM place_names").fetchall():
        places.setdefault(s, []).append(c)
    return places


def test_split_matches_sql(spark, sf_dir):
    assert_same(address_jobs.split_addresses(spark, sf_dir), duck(sf_dir), ops.SPLIT_ADDRESSES_SQL)


def test_match_city_matches_sql(spark, sf_dir):
    assert_same(address_jobs.match_city(spark, sf_dir), duck(sf_dir), ops.MATCH_CITY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_geocoder_rows_match_python_model(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(data_dir)
    places = _places(con)
    raw = con.sql("SELECT addr_id, address FROM raw_addresses WHERE address IS NOT NULL ORDER BY addr_id").fetchall()
    rows = {r.addr_id: r for r in address_jobs.geocoder_batches(spark, data_dir, batch_size=100).collect()}
    assert len(rows) == len(raw)
    for i, (addr_id, address) in enumerate(raw):
        _, state, zip_, city, _, street = model(address, places)
        r = rows[addr_id]
        assert (r.id, r.batch, r.state, r.zip, r.city, r.street) == (i, i // 100, state, zip_, city, street), address


def test_street_examples(spark):
    places = spark.createDataFrame([("TN", "memphis")], "state string, city string")
    addrs = spark.createDataFrame(
        [(1, "1234 Main St Memphis TN 38103"), (2, "12 Main St Apt 4 Memphis TN 38103"), (3, "TN 38103"),
         (4, "5 Elm Rd, Nowhere, XX 00000"), (5, None), (6, "9 Oak #300 & Co (Memphis) TN 1")],
        "addr_id long, address string")
    got = {r.addr_id: (r.street, r.city, r.state, r.zip) for r in ops.geocoder_rows(addrs, places).collect()}
    assert got[1] == ("1234 Main St", "Memphis", "TN", "38103")
    assert got[2] == ("12 Main St Apt", "Memphis", "TN", "38103")
    assert got[3] == ("", "", "", "")
    assert got[4] == ("5 Elm Rd", "Nowhere", "XX", "00000")
    assert got[6] == ("9 Oak", "Memphis", "TN", "1")
    assert 5 not in got
    last = {r.addr_id: r.street for r in ops.geocoder_rows(addrs, places, number="last").collect()}
    assert last[2] == "4 Main St Apt"
