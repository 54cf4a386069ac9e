"""Physical plans: no Python in the hot path, no Cartesian product with the
position facts, filters and pruning reach the scans."""

import os

import pytest

from skytally import jobs

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def _plan(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", [
    "congestion_history", "congestion_live", "radius_matches", "arrivals_7d", "arrivals_daily",
    "arrival_origins", "decode_state_vectors", "decode_receiver_feed", "decode_arrivals",
    "quality_report", "headline", "arrivals_rolling_7d", "slice_metrics",
])
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, ROOT))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_radius_join_is_an_equi_join_on_cells(spark):
    plan = _plan(jobs.radius_matches(spark, ROOT))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "cell_y" in plan and "cell_x" in plan


def test_scan_pruning_and_pushdown(spark):
    text = _plan(jobs.dim_home_airports(spark, ROOT))
    assert "EqualTo(iso_country,MY)" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "keywords" not in read_schema and "home_link" not in read_schema


def test_dedupe_limits_rows_before_the_shuffle(spark):
    text = _plan(jobs.read_state_history(spark, ROOT))
    assert "WindowGroupLimit" in text
