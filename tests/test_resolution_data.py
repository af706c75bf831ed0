"""The resolution queries on the given tables against plain-Python brute force, and the
approximate distinct count against the exact one."""

from __future__ import annotations
from docketlake.plans import case_jobs
from tests.conftest import duck


def _band(names):
    items = sorted(names.items())
    return [(a, b) for a, (_, pa) in items for b, (_, pb) in items if a < b and 5 * pb >= 4 * pa and 5 * pb <= 6 * pa]


def test_approx_distinct_defendants_within_tolerance(spark, sf_dir):
    from docketlake.operators.cases import LATEST_CASES_SQL

    exact = {
        (c, y): (n, d)
        for c, y, n, d in duck(sf_dir).sql(f"""
            WITH l AS ({LATEST_CASES_SQL})
            SELECT l.county, year(l.date_filed), count(*),
                   count(DISTINCT regexp_replace(lower(trim(p.party_name)), '\\s+', ' ', 'g'))
            FROM case_parties p JOIN l USING (case_key)
            WHERE p.party_type = 'defendant' AND p.party_name IS NOT NULL GROUP BY ALL""").fetchall()
    }
    got = {(r.county, r.year_filed): (r.rows, r.distinct_defendants)
           for r in case_jobs.approx_distinct_defendants(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k][1] - exact[k][1]) <= 0.05 * exact[k][1] for k in got)
    assert all(got[k][0] == exact[k][0] for k in got)
    assert close >= 0.95 * len(got)
