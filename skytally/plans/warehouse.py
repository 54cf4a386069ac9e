"""The model graph of one build, as lazily built DataFrames.

``Warehouse`` reads the landed tables below a root folder and exposes every
staging view and mart as a property.  Nothing runs until an action; each
property is built once per instance, so composite reports share one plan
fragment per model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import staging
from skytally.plans import marts
from skytally.session import work_path
from skytally.sources.history import latest_arrivals, latest_states
from skytally.sources.tables import read_table


# Attribute of each model, in an order in which every model follows its inputs.
MODELS = {
    "clean_airports": "airports", "clean_states": "states", "clean_state_history": "positions", "clean_arrivals": "flights",
    "dim_home_airports": "home", "airport_distances": "distances", "congestion_live": "congestion_live",
    "congestion_history": "congestion_history", "arrivals_7d": "arrivals_7d", "arrivals_daily": "arrivals_daily",
    "arrival_origins": "arrival_origins",
}


class Warehouse:
    """Staging views and marts over the tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: int = marts.AS_OF,
                 country: str = marts.HOME_COUNTRY, radius_km: float = marts.RADIUS_KM):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.country = country
        self.radius_km = radius_km

    def model(self, name: str) -> DataFrame:
        """A staging model or mart by the name of its query."""
        return getattr(self, MODELS[name])

    def materialise(self, *names: str) -> None:
        """Replace the named attributes by tables that hold their rows.

        Each is computed once and written as Parquet to the shared working folder;
        everything built on it afterwards reads only the columns it needs.  A build uses
        this for models that feed several marts, which also cuts lineage,
        so a lost executor never sends a task back to the raw tables.
        """
        for name in names:
            path = work_path(self.spark, f"model-{name}")
            getattr(self, name).write.parquet(path)
            self.use_written(name, path)

    def use_written(self, name: str, path: str) -> None:
        """Read the named attribute from the Parquet folder that holds its rows."""
        self.__dict__[name] = self.spark.read.schema(getattr(self, name).schema).parquet(path)

    def raw(self, name: str, optional: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, optional=optional)

    # staging
    @cached_property
    def airports(self) -> DataFrame:
        return staging.clean_airports(self.raw("airports"))

    @cached_property
    def home(self) -> DataFrame:
        return staging.home_airports(self.airports, self.country)

    @cached_property
    def scheduled(self) -> DataFrame:
        return staging.scheduled(self.home)

    @cached_property
    def states(self) -> DataFrame:
        return staging.clean_states(self.raw("aircraft_states", optional=True))

    @cached_property
    def state_history(self) -> DataFrame:
        return latest_states(self.raw("aircraft_states_history", optional=True))

    @cached_property
    def positions(self) -> DataFrame:
        return staging.clean_state_history(self.state_history)

    @cached_property
    def arrival_history(self) -> DataFrame:
        return latest_arrivals(self.raw("arrivals_history", optional=True))

    @cached_property
    def flights(self) -> DataFrame:
        return staging.clean_arrivals(self.raw("arrivals", optional=True),
                                      self.raw("arrivals_history", optional=True))

    # marts
    @cached_property
    def distances(self) -> DataFrame:
        return marts.airport_distances(self.home)

    @cached_property
    def radius_matches(self) -> DataFrame:
        return marts.radius_matches(self.scheduled, self.positions, self.radius_km)

    @cached_property
    def congestion_live(self) -> DataFrame:
        return marts.congestion_live(self.scheduled, self.states, self.radius_km)

    @cached_property
    def congestion_history(self) -> DataFrame:
        return marts.congestion_history(self.scheduled, self.positions, self.radius_km)

    @cached_property
    def arrivals_7d(self) -> DataFrame:
        if "flights" in self.__dict__:
            return marts.arrivals_window(self.flights, self.home, self.as_of)
        since = self.as_of - marts.TRAILING_DAYS * 86400
        recent = staging.clean_recent_arrivals(self.raw("arrivals", optional=True), self.raw("arrivals_history", optional=True), since)
        return marts.arrivals_window(recent, self.home, self.as_of)

    @cached_property
    def arrivals_daily(self) -> DataFrame:
        return marts.arrivals_daily(self.flights, self.home)

    @cached_property
    def arrival_origins(self) -> DataFrame:
        return marts.arrival_origins(self.flights, self.airports, self.home, self.country)

    @cached_property
    def route_totals(self) -> DataFrame:
        return marts.route_totals(self.arrival_origins)

    @cached_property
    def flight_tracks(self) -> DataFrame:
        return marts.flight_tracks(self.flights, self.positions, self.airports)

    @cached_property
    def departure_destinations(self) -> DataFrame:
        return marts.departure_destinations(self.flights, self.airports, self.home, self.country)

    @cached_property
    def arrivals_with_airport(self) -> DataFrame:
        return marts.arrivals_with_airport(self.flights, self.home)

    def marts(self) -> dict[str, DataFrame]:
        """The seven contracted marts by name."""
        return {
            "dim_home_airports": self.home,
            "airport_distances": self.distances,
            "congestion_live": self.congestion_live,
            "congestion_history": self.congestion_history,
            "arrivals_7d": self.arrivals_7d,
            "arrivals_daily": self.arrivals_daily,
            "arrival_origins": self.arrival_origins,
        }
