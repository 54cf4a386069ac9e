"""Every query with a equivalent SQL statement returns the same rows as
DuckDB running that statement over the same tables."""

import os

import pytest

import compare
from skytally import jobs
from skytally.plans import build, collect, ingest, landings, marts, metrics, quality, refresh, reports
from skytally.sources import payloads
from skytally.streaming import congestion

MODULES = (build, marts, metrics, reports, quality, collect, ingest, landings, refresh, payloads, congestion)


def _equivalent_sql():
    found = {}
    for name in dir(jobs):
        fn = getattr(jobs, name)
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        for mod in MODULES:
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if isinstance(sql, str):
                found[name] = sql
                break
    return found


EQUIVALENT = _equivalent_sql()


def test_equivalent_sql_covers_the_marts():
    for name in ("congestion_history", "congestion_live", "airport_distances", "arrivals_7d",
                 "arrivals_daily", "arrival_origins", "quality_report", "headline"):
        assert name in EQUIVALENT


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EQUIVALENT))
def test_matches_equivalent_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = compare.duck(root)
    compare.assert_same(getattr(jobs, name)(spark, root), con, EQUIVALENT[name])
