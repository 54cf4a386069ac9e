"""Streams equal the batch collectors, across batch boundaries, restarts and
replays.  The landed answers are the given payload tables, split into
several files so that runs span micro-batches."""

import os

from pyspark.sql import functions as F

import compare
from rows import frame, history_state
from skytally import jobs, schemas
from skytally.plans import marts
from skytally.plans.warehouse import Warehouse
from skytally.sources.tables import read_table
from skytally.streaming.congestion import CongestionStream
from skytally.streaming.history import ArrivalHistoryStream, StateHistoryStream

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _land(spark, name, folder, pieces):
    """Write the table as ``pieces`` files in payload order, one at a time."""
    df = read_table(spark, ROOT, name).orderBy("payload_id")
    rows = df.collect()
    size = max(1, -(-len(rows) // pieces))
    files = []
    for i in range(0, len(rows), size):
        path = f"{folder}/part{i:05d}"
        spark.createDataFrame(rows[i:i + size], schemas.TABLES[name]).coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _move_in(src_parts, dest):
    os.makedirs(dest, exist_ok=True)
    for p in src_parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(dest, f"{os.path.basename(p)}-{f}"))


def _rows(df):
    return compare.spark_rows(df)


def test_state_stream_equals_batch_after_restart_and_replay(spark, scratch):
    states = _land(spark, "state_payloads", f"{scratch}/src/states", 4)
    feed = _land(spark, "feed_payloads", f"{scratch}/src/feed", 5)
    base = read_table(spark, ROOT, "aircraft_states_history")
    stream = StateHistoryStream(spark, base, f"{scratch}/history", f"{scratch}/landed")
    sdir, fdir, ck = f"{scratch}/in/states", f"{scratch}/in/feed", f"{scratch}/ck"
    _move_in(states[:2], sdir)
    _move_in(feed[:2], fdir)
    stream.start(sdir, fdir, ck).awaitTermination()
    # restart with more answers landed
    _move_in(states[2:], sdir)
    _move_in(feed[2:], fdir)
    again = StateHistoryStream(spark, base, f"{scratch}/history", f"{scratch}/landed")
    again.start(sdir, fdir, ck).awaitTermination()
    # replay one landed batch by hand: nothing changes
    before = _rows(again.store.read())
    replay = spark.read.schema(schemas.STATE_PAYLOADS).parquet(states[1]).withColumn("_kind", F.lit("state"))
    again.apply(replay, 999)
    assert _rows(again.store.read()) == before
    assert before == _rows(jobs.collect_states_run(spark, ROOT))


def test_arrival_stream_equals_batch(spark, scratch):
    parts = _land(spark, "arrival_payloads", f"{scratch}/src/arr", 6)
    base = read_table(spark, ROOT, "arrivals_history")
    adir, ck = f"{scratch}/in/arr", f"{scratch}/ck"
    _move_in(parts[:3], adir)
    ArrivalHistoryStream(spark, base, f"{scratch}/history", f"{scratch}/landed").start(adir, ck).awaitTermination()
    _move_in(parts[3:], adir)
    s = ArrivalHistoryStream(spark, base, f"{scratch}/history", f"{scratch}/landed")
    s.start(adir, ck, files_per_trigger=2).awaitTermination()
    assert _rows(s.store.read()) == _rows(jobs.collect_arrivals_run(spark, ROOT))


def test_congestion_stream_equals_batch_on_final_history(spark, scratch):
    states = _land(spark, "state_payloads", f"{scratch}/src/states", 3)
    feed = _land(spark, "feed_payloads", f"{scratch}/src/feed", 3)
    w = Warehouse(spark, ROOT)
    sdir, fdir = f"{scratch}/in/states", f"{scratch}/in/feed"
    _move_in(states, sdir)
    _move_in(feed, fdir)
    stream = CongestionStream(spark, w.scheduled, w.raw("aircraft_states_history"), f"{scratch}/history",
                              f"{scratch}/landed", f"{scratch}/congestion")
    stream.start(sdir, fdir, f"{scratch}/ck").awaitTermination()
    from skytally.operators.staging import clean_state_history
    from skytally.sources.history import latest_states

    final = clean_state_history(latest_states(stream.history.store.read()))
    assert _rows(stream.read()) == _rows(marts.congestion_history(w.scheduled, final))


def _answers(spark, kind, *rows):
    """Made-up state answers: (payload_id, run_id, fetched_at, icao24, snapshot_ts)."""
    made = [(i, run, at, i, 200, '{"time": %d, "states": [["%s", "T1", "X", 1, 1, 102.0, 4.0, 900, false, 80, 0, 0, null, 900, null, false, 0]]}' % (t, icao))
            for i, run, at, icao, t in rows]
    return spark.createDataFrame(made, schemas.STATE_PAYLOADS).withColumn("_kind", F.lit(kind))


def test_a_run_that_moves_to_the_next_month_leaves_the_old_one(spark, scratch):
    base = spark.createDataFrame([], schemas.AIRCRAFT_STATES_HISTORY)
    october, november = 1761955000, 1761955500  # on both sides of 2025-11-01 00:00 UTC
    seen = []
    stream = StateHistoryStream(spark, base, f"{scratch}/history", f"{scratch}/landed",
                                on_snapshots=lambda s: seen.append({r[0] for r in s.collect()}))
    stream.apply(_answers(spark, "state", (1, 10, october, "abc001", 50)), 0)
    assert [r["month"] for r in stream.store.read().collect()] == ["2025-10"]
    late = _answers(spark, "state", (2, 10, november, "abc002", 60))
    # the stream stops after landing the answer and before the rebuild; the batch comes again
    stream.states.append_new(late.drop("_kind"), [10])
    StateHistoryStream(spark, base, f"{scratch}/history", f"{scratch}/landed").apply(late, 1)
    assert sorted((r["icao24"], r["month"]) for r in stream.store.read().collect()) == [("abc001", "2025-11"), ("abc002", "2025-11")]
    assert seen == [{50}]


def test_only_touched_snapshots_are_recomputed_when_a_run_changes_month(spark, scratch, monkeypatch):
    feed = lambda i, at, icao: spark.createDataFrame(
        [(i, 10, at, i, 200, '{"now": 1, "ac": [{"hex": "%s", "lat": 4.0, "lon": 102.0, "alt_baro": 900}]}' % icao)],
        schemas.FEED_PAYLOADS).withColumn("_kind", F.lit("feed"))  # made-up answers
    october, november = 1761955000, 1761955500  # on both sides of 2025-11-01 00:00 UTC
    old = [history_state("abc009", 4.0, 102.0, october - 9000 * k, october - 9000 * k + 5, "2025-10") for k in range(1, 6)]
    sched = spark.createDataFrame([("WXAA", "Field", "AAA", 4.0, 102.0)], "ident string, name string, iata_code string, latitude double, longitude double")
    stream = CongestionStream(spark, sched, frame(spark, "aircraft_states_history", old), f"{scratch}/history", f"{scratch}/landed", f"{scratch}/congestion")
    final = lambda: marts.congestion_history(sched, stream._positions())
    recomputed = []
    whole = marts.congestion_history
    monkeypatch.setattr(marts, "congestion_history", lambda s, positions, km: (recomputed.append({r[0] for r in positions.select("snapshot_ts").distinct().collect()}), whole(s, positions, km))[1])
    for batch, answers in enumerate([feed(2, november, "abc002"), feed(1, october, "abc001"), _answers(spark, "state", (3, 10, november + 60, "abc003", 1761955030))]):
        stream.history.apply(answers, batch)
    # the run's position answers came last and replace what the receiver feed gave for it
    assert len(recomputed[0]) == 6 and recomputed[1] <= {october, november} and recomputed[2] == {1761955030}
    monkeypatch.undo()
    assert _rows(stream.read()) == _rows(final()) and stream.read().count() == 6


def test_stale_snapshots_go_when_the_series_is_refreshed_after_a_stop(spark, scratch):
    sched = spark.createDataFrame([("WXAA", "Field", "AAA", 4.0, 102.0)], "ident string, name string, iata_code string, latitude double, longitude double")
    base = spark.createDataFrame([], schemas.AIRCRAFT_STATES_HISTORY)
    october, november = 1761955000, 1761955500
    make = lambda: CongestionStream(spark, sched, base, f"{scratch}/history", f"{scratch}/landed", f"{scratch}/congestion")
    feed = spark.createDataFrame([(1, 10, october, 1, 200, '{"now": 1, "ac": [{"hex": "abc001", "lat": 4.0, "lon": 102.0}]}')], schemas.FEED_PAYLOADS)
    make().history.apply(feed.withColumn("_kind", F.lit("feed")), 0)
    late = _answers(spark, "state", (2, 10, november, "abc002", 1761955100))
    # the stream stops after the merge and before the refresh; the batch comes again
    stopped = make()
    stopped.history.on_snapshots = lambda s: None
    stopped.history.apply(late, 1)
    again = make()
    again.history.apply(late, 1)
    assert _rows(again.read()) == _rows(marts.congestion_history(sched, again._positions())) and again.read().count() == 1
