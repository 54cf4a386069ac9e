"""One job per named query: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the landed tables as ``<root>/<table>.parquet``.
Each job builds the model graph over those tables and returns a lazy
DataFrame; nothing is collected.  Jobs that maintain a history store or a
stream write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.plans import build, collect, ingest, landings, marts, metrics, quality, refresh, reports
from skytally.plans.warehouse import Warehouse
from skytally.session import path_exists, work_path
from skytally.sources import payloads, sinks
from skytally.sources.tables import read_parquet, read_table, stream_path, table_path
from skytally.streaming.congestion import CongestionStream
from skytally.streaming.history import ArrivalHistoryStream, StateHistoryStream


def _w(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _staged_flights(spark: SparkSession, root: str) -> Warehouse:
    """For jobs that read the flights for several marts: the histories are deduplicated once."""
    w = _w(spark, root)
    w.materialise("flights")
    return w


# staging ------------------------------------------------------------------

def clean_airports(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "clean_airports")


def clean_states(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "clean_states")


def read_state_history(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).state_history


def clean_state_history(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "clean_state_history")


def read_arrival_history(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).arrival_history


def clean_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "clean_arrivals")


# marts --------------------------------------------------------------------

def dim_home_airports(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "dim_home_airports")


def airport_distances(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "airport_distances")


def radius_matches(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).radius_matches


def congestion_live(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "congestion_live")


def congestion_history(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "congestion_history")


def arrivals_7d(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "arrivals_7d")


def arrivals_daily(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "arrivals_daily")


def arrival_origins(spark: SparkSession, root: str) -> DataFrame:
    return quality.guarded(_w(spark, root), "arrival_origins")


def route_totals(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).route_totals


def arrivals_with_airport(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).arrivals_with_airport


# metrics ------------------------------------------------------------------

def total_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.total_arrivals(_w(spark, root).flights)


def arriving_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return metrics.arriving_aircraft(_w(spark, root).flights)


def arrivals_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    return metrics.arrivals_rolling_7d(_w(spark, root).flights)


def arrivals_dod_change(spark: SparkSession, root: str) -> DataFrame:
    return metrics.arrivals_dod_change(_w(spark, root).flights)


def avg_airport_congestion(spark: SparkSession, root: str) -> DataFrame:
    return metrics.avg_airport_congestion(_w(spark, root).congestion_history)


def peak_airport_congestion(spark: SparkSession, root: str) -> DataFrame:
    return metrics.peak_airport_congestion(_w(spark, root).congestion_history)


def origin_flights_total(spark: SparkSession, root: str) -> DataFrame:
    return metrics.origin_flights_total(_w(spark, root).arrival_origins)


def international_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.international_arrivals(_w(spark, root).arrival_origins)


def domestic_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.domestic_arrivals(_w(spark, root).arrival_origins)


def international_share(spark: SparkSession, root: str) -> DataFrame:
    return metrics.international_share(_w(spark, root).arrival_origins)


def distinct_origin_airports(spark: SparkSession, root: str) -> DataFrame:
    return metrics.distinct_origin_airports(_w(spark, root).arrival_origins)


def slice_metrics(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return metrics.region_week_metrics(w.flights, w.home)


# reports ------------------------------------------------------------------

def pair_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.pair_members(_w(spark, root).distances)


def busiest_airport(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_airport(_w(spark, root).congestion_live)


def busy_airports(spark: SparkSession, root: str) -> DataFrame:
    return reports.busy_airports(_w(spark, root).congestion_live)


def top_congested(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_congested(_w(spark, root).congestion_live)


def peak_congestion(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_congestion(_w(spark, root).congestion_history)


def top_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_series(_w(spark, root).congestion_history)


def active_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_series(_w(spark, root).congestion_history)


def origin_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.origin_totals(_w(spark, root).route_totals)


def top_origins(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_origins(_w(spark, root).route_totals)


def country_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_totals(_w(spark, root).route_totals)


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_countries(_w(spark, root).route_totals)


def busiest_route(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_route(_w(spark, root).route_totals)


def international_split(spark: SparkSession, root: str) -> DataFrame:
    return reports.international_split(spark, _w(spark, root).route_totals)


def airport_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.airport_counts(_w(spark, root).home)


def airports_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.airports_by_type(_w(spark, root).home)


def airport_bounds(spark: SparkSession, root: str) -> DataFrame:
    return reports.airport_bounds(_w(spark, root).home)


def distance_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.distance_stats(_w(spark, root).distances)


def extreme_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.extreme_pairs(_w(spark, root).distances)


def symmetric_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.symmetric_pairs(_w(spark, root).distances)


def distances_from(spark: SparkSession, root: str, airport: str = "WKHB") -> DataFrame:
    return reports.distances_from(_w(spark, root).distances, airport)


def label_pairs(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.label_pairs(w.distances, w.home)


def distance_matrix(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.distance_matrix(reports.label_pairs(w.distances, w.home))


def distinct_arrival_dates(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_arrival_dates(_w(spark, root).arrivals_daily)


def drop_edge_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.drop_edge_days(_w(spark, root).arrivals_daily)


def run_metadata(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.run_metadata(spark, w.raw("aircraft_states", optional=True), w.arrivals_7d, w.as_of)


def headline(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.headline(spark, w.home, w.distances, w.arrivals_7d, w.congestion_live)


def distinct_sources(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_sources(_w(spark, root).raw("aircraft_states", optional=True))


# data quality -------------------------------------------------------------

def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_violations(_w(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_w(spark, root))


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.accepted_value_violations(_w(spark, root))


def distance_range_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.distance_range_violations(_w(spark, root))


def icao_code_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.icao_code_violations(_staged_flights(spark, root))


def epoch_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.epoch_violations(_w(spark, root))


def mart_contracts(spark: SparkSession, root: str) -> DataFrame:
    return quality.mart_contracts(_staged_flights(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(_staged_flights(spark, root))


# ingest -------------------------------------------------------------------

def decode_state_vectors(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_state_vectors(read_table(spark, root, "state_payloads")).select(
        *payloads.STATE_VECTOR_COLUMNS
    )


def decode_receiver_feed(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_receiver_feed(read_table(spark, root, "feed_payloads")).select(
        *payloads.FEED_COLUMNS
    )


def decode_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_arrivals(read_table(spark, root, "arrival_payloads"))


def choose_source_per_run(spark: SparkSession, root: str) -> DataFrame:
    return collect.source_per_run(
        read_table(spark, root, "state_payloads"), read_table(spark, root, "feed_payloads")
    )


def backfill_windows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.backfill_windows(read_table(spark, root, "arrivals_history"))


def within_bbox(spark: SparkSession, root: str) -> DataFrame:
    return ingest.within_home_box(_w(spark, root).state_history)


def near_centres(spark: SparkSession, root: str) -> DataFrame:
    return ingest.near_feed_centres(_w(spark, root).state_history)


# history collectors -------------------------------------------------------

def collect_states_run(spark: SparkSession, root: str) -> DataFrame:
    store = collect.state_store(spark, work_path(spark, "state-history"), read_table(spark, root, "aircraft_states_history"))
    collect.collect_states(store, read_table(spark, root, "state_payloads"),
                           read_table(spark, root, "feed_payloads"))
    return store.read()


def collect_arrivals_run(spark: SparkSession, root: str) -> DataFrame:
    store = collect.arrival_store(spark, work_path(spark, "arrival-history"), read_table(spark, root, "arrivals_history"))
    collect.collect_arrivals(store, read_table(spark, root, "arrival_payloads"))
    return store.read()


def snapshot_growth(spark: SparkSession, root: str) -> DataFrame:
    states = collect.state_store(spark, work_path(spark, "state-history"), read_table(spark, root, "aircraft_states_history"))
    arrivals = collect.arrival_store(spark, work_path(spark, "arrival-history"), read_table(spark, root, "arrivals_history"))
    g1 = collect.collect_states(states, read_table(spark, root, "state_payloads"),
                                read_table(spark, root, "feed_payloads"))
    g2 = collect.collect_arrivals(arrivals, read_table(spark, root, "arrival_payloads"))
    return g1.select(F.lit("aircraft_states").alias("history"), "*").unionByName(
        g2.select(F.lit("arrivals").alias("history"), "*")
    )


def load_live_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals that the latest run answered; the table as it was if there are none."""
    table = work_path(spark, "arrivals")
    new_rows = payloads.latest_run_arrivals(read_table(spark, root, "arrival_payloads"))
    if sinks.replace_table(spark, new_rows, table):
        return read_parquet(spark, sinks.current_version(spark, table), schemas.ARRIVALS)
    return read_table(spark, root, "arrivals")


def load_live_states(spark: SparkSession, root: str) -> DataFrame:
    """The positions of the latest run's first source that has rows; an error if none has."""
    table = work_path(spark, "aircraft-states")
    new_rows = collect.latest_positions(read_table(spark, root, "state_payloads"), read_table(spark, root, "feed_payloads"))
    if not sinks.replace_table(spark, new_rows, table):
        raise RuntimeError("no position source of the latest run has rows; the table stays as it was")
    return read_parquet(spark, sinks.current_version(spark, table), schemas.AIRCRAFT_STATES)


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    return collect.source_coverage(read_table(spark, root, "state_payloads"), read_table(spark, root, "feed_payloads"))


# streaming ----------------------------------------------------------------

def stream_state_history(spark: SparkSession, root: str) -> DataFrame:
    work = work_path(spark, "stream-states")
    base = read_table(spark, root, "aircraft_states_history")
    stream = StateHistoryStream(spark, base, f"{work}/history", f"{work}/landed")
    stream.start(stream_path(spark, table_path(root, "state_payloads")),
                 stream_path(spark, table_path(root, "feed_payloads")),
                 f"{work}/checkpoint").awaitTermination()
    return stream.store.read()


def stream_arrival_history(spark: SparkSession, root: str) -> DataFrame:
    work = work_path(spark, "stream-arrivals")
    base = read_table(spark, root, "arrivals_history")
    stream = ArrivalHistoryStream(spark, base, f"{work}/history", f"{work}/landed")
    stream.start(stream_path(spark, table_path(root, "arrival_payloads")), f"{work}/checkpoint").awaitTermination()
    return stream.store.read()


def stream_congestion(spark: SparkSession, root: str) -> DataFrame:
    work = work_path(spark, "stream-congestion")
    w = _w(spark, root)
    stream = CongestionStream(spark, w.scheduled, w.raw("aircraft_states_history"),
                              f"{work}/history", f"{work}/landed", f"{work}/congestion")
    stream.start(stream_path(spark, table_path(root, "state_payloads")),
                 stream_path(spark, table_path(root, "feed_payloads")),
                 f"{work}/checkpoint").awaitTermination()
    if not path_exists(spark, f"{work}/congestion"):
        return w.congestion_history
    return stream.read()


# full build ---------------------------------------------------------------

def elt_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the build into a fresh folder; rows written per table, read back."""
    w = _w(spark, root)
    return build.written_rows(w, build.elt_build(w, work_path(spark, "build")))


def export_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Write the dashboard extracts into a fresh folder; rows per extract, read back."""
    w = _staged_flights(spark, root)
    return build.written_rows(w, build.export_extracts(w, work_path(spark, "extracts")))


def gated_build(spark: SparkSession, root: str) -> DataFrame:
    """Build into a fresh folder, skipping what stands on a model that fails its checks; one row per model."""
    return build.gated_build(_w(spark, root), work_path(spark, "gated-build"))


def extract_profile(spark: SparkSession, root: str) -> DataFrame:
    """Write the dashboard extracts and profile the columns of the written files."""
    return build.extract_profile(_w(spark, root), work_path(spark, "extracts"))


# added views of the arrivals ------------------------------------------------

def hourly_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return metrics.hourly_arrival_profile(_w(spark, root).flights)


def route_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return metrics.route_daily_trend(_w(spark, root).arrival_origins)


def airport_pair_density(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return marts.airport_pair_density(w.scheduled, w.positions, w.radius_km)


def late_collection_share(spark: SparkSession, root: str) -> DataFrame:
    return metrics.late_collection_share(_w(spark, root).arrival_history, read_table(spark, root, "arrival_log"))


def departure_destinations(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).departure_destinations


def flight_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).flight_tracks


def refetch_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows whose arrival requests all failed, to be asked again."""
    return ingest.refetch_windows(read_table(spark, root, "arrival_payloads"), read_table(spark, root, "arrivals_history"))


def distinct_landings(spark: SparkSession, root: str) -> DataFrame:
    return landings.distinct_landings(_w(spark, root).flights)


def previous_landings(spark: SparkSession, root: str) -> DataFrame:
    return landings.previous_landings(_w(spark, root).flights)


def source_agreement(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return collect.source_agreement(read_table(spark, root, "state_payloads"), read_table(spark, root, "feed_payloads"), w.scheduled, w.radius_km)


def refresh_arrivals_daily(spark: SparkSession, root: str) -> DataFrame:
    """Collect the landed answers and correct the stored daily counts; one row per changed airport-day."""
    base = read_table(spark, root, "arrivals_history")
    daily = refresh.daily_store(spark, work_path(spark, "arrivals-daily"))
    refresh.count_days(daily, base)
    history = collect.arrival_store(spark, work_path(spark, "arrival-history"), base)
    return refresh.collect_and_refresh(daily, history, read_table(spark, root, "arrival_payloads"))
