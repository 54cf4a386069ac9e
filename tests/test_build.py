"""Builds that stop at faults, and extracts that lose nothing (all rows made up)."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from rows import airport, flight, history_flight, history_state, state, write_tables
from skytally import jobs
from skytally.plans import build, quality
from skytally.plans.warehouse import Warehouse

AS_OF = 1767225600
H = 3600


def _tables(spark, folder, **changed):
    tables = {
        "airports": [airport("WXAA", 4.0, 102.0, iata="AAA"), airport("WXBB", 4.5, 103.0, name=' "Big", \\ field\nNorth '), airport("QQCC", 20.0, 60.0, country="OM")],
        "aircraft_states": [state("a1", 4.0, 102.0, AS_OF), state("a2", 4.5, 103.0, AS_OF, on_ground=True)],
        "aircraft_states_history": [history_state("a1", 4.0, 102.0, AS_OF - 6 * H, AS_OF - 5 * H, "2025-12")],
        "arrivals": [flight("a1", "WXAA", AS_OF - 3 * H, AS_OF - H, origin="QQCC"), flight("a2", "WXBB", AS_OF - 3 * H, AS_OF - H, origin="WXAA")],
        "arrivals_history": [history_flight("a3", "WXAA", AS_OF - 900 * H, AS_OF - 899 * H, AS_OF - 890 * H, "2025-11", origin="WXBB")],
    }
    return write_tables(spark, folder, **{**tables, **changed})


def _states(report):
    return {r.model: r.status for r in report.collect()}


def test_marts_are_written_once_where_they_are_published(spark, scratch):
    w = Warehouse(spark, _tables(spark, f"{scratch}/tables"))
    build.gated_build(w, f"{scratch}/out")
    for mart in quality.MART_CONTRACTS:
        files = w.model(mart).inputFiles()
        assert files and all(f"/out/marts/{mart}/version-000001/" in f for f in files)


def test_a_fault_in_the_catalogue_skips_every_mart(spark, scratch):
    root = _tables(spark, scratch, airports=[airport("WXAA", 4.0, 102.0, id_=1), airport("WXAA", 4.5, 103.0, id_=2)])
    states = _states(build.gated_build(Warehouse(spark, root), f"{scratch}/out"))
    assert states["clean_airports"] == "failed" and states["clean_arrivals"] == "passed"
    assert all(states[m] == "skipped" for m in build.MODEL_INPUTS)


def test_faults_spread_as_the_equivalent_sql_says(spark, scratch):
    import compare

    root = _tables(spark, scratch, aircraft_states=[state("a1", 4.0, 102.0, AS_OF, source="elsewhere")], arrivals=[flight("a1", "wxaa", AS_OF - 3 * H, AS_OF - H)])
    con = compare.duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("airports", "aircraft_states", "aircraft_states_history", "arrivals", "arrivals_history"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet/*.parquet')")
    report = build.gated_build(Warehouse(spark, root), f"{scratch}/out")
    compare.assert_same(report, con, build.GATED_BUILD_SQL)
    assert {m for m, s in _states(report).items() if s == "failed"} == {"clean_states", "arrivals_7d", "arrivals_daily"}


def test_empty_models_pass(spark, scratch):
    root = write_tables(spark, scratch, airports=[airport("WXAA", 4.0, 102.0)])
    report = build.gated_build(Warehouse(spark, root), f"{scratch}/out").collect()
    assert {r.status for r in report} == {"passed"} and {r.model: r.row_count for r in report}["arrivals_daily"] == 0


@pytest.mark.parametrize("model, tables", [
    ("clean_airports", {"airports": [airport("WXAA", 4.0, 102.0), airport("WXAA", 4.5, 103.0, id_=7)]}),
    ("clean_airports", {"airports": [airport("WXAA", "n/a", 102.0)]}),
    ("clean_states", {"aircraft_states": [state("a", 4.0, 102.0, AS_OF, source="elsewhere")]}),
    ("clean_state_history", {"aircraft_states_history": [history_state("a", 4.0, 102.0, AS_OF + 90000, AS_OF, "2025-12")]}),
    ("clean_arrivals", {"arrivals": [flight("a", None, AS_OF - H, AS_OF)]}),
    ("arrivals_daily", {"arrivals": [flight("a", "wxaa", AS_OF - H, AS_OF)]}),
    ("congestion_live", {"airports": [airport("WXAA", 4.0, 102.0) | {"name": None}]}),
])
def test_single_queries_fail_on_rows_that_break_a_check(spark, scratch, model, tables):
    assert getattr(jobs, model)(spark, _tables(spark, f"{scratch}/good")).count() >= 0
    with pytest.raises(PySparkException, match=model):
        getattr(jobs, model)(spark, _tables(spark, f"{scratch}/bad", **tables)).collect()


def test_shared_airport_codes_are_reported_but_stay(spark, scratch):
    root = _tables(spark, scratch, airports=[airport("WXAA", 4.0, 102.0), airport("WXBB", 4.5, 103.0, icao="WXAA")])
    assert sorted(r.arrivals_7d for r in jobs.arrivals_7d(spark, root).where("arrival_airport_icao = 'WXAA'").collect()) == [1, 1]
    assert [r["value"] for r in jobs.duplicate_keys(spark, root).collect()] == ["WXAA"]


def test_extract_profile_equals_the_rows_before_writing(spark, scratch):
    root = _tables(spark, scratch)
    w = Warehouse(spark, root)
    got = {(r.extract, r.column_name): tuple(r)[2:] for r in build.extract_profile(w, f"{scratch}/out").collect()}
    assert len(got) == 55
    for name, df in build.extracts(w).items():
        held = df.collect()
        for f in df.schema.fields:
            values = [r[f.name] for r in held if r[f.name] is not None]
            number, text = f.dataType.typeName() in ("integer", "long", "double"), f.dataType.typeName() == "string"
            assert got[name, f.name] == (
                len(held), len(held) - len(values), len(set(values)), float(min(values)) if number and values else None,
                float(max(values)) if number and values else None, values.count("") if text else None, sum(map(len, values)) if text else None), (name, f.name)


def test_report_covers_only_the_models_asked_for(spark, scratch):
    w = Warehouse(spark, _tables(spark, scratch))
    assert {r["check"].split(".")[0] for r in quality.quality_report(w, {"clean_states", "airport_distances"}).collect()} == {"clean_states", "airport_distances"}
