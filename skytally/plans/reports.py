"""Dashboard reports: summaries, rankings and reshaped views of the marts.

Rankings use Spark's distributed top-k (``orderBy().limit()``, planned as
``TakeOrderedAndProject``); the rank number is added afterwards on at most
k rows, so no step ever gathers a whole table into one partition.  One-row
summaries are global aggregates attached as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.sqltext import with_ctes
from skytally.functions.text import code_or_ident
from skytally.functions.time import utc_text
from skytally.operators.sizing import sized_broadcast
from skytally.operators.staging import (
    STAGED_AIRPORTS_SQL,
    STAGED_ARRIVALS_SQL,
    STAGED_STATE_HISTORY_SQL,
    STAGED_STATES_SQL,
)
from skytally.plans.marts import (
    AIRPORT_DISTANCES_CTE,
    ARRIVAL_ORIGINS_CTE,
    ARRIVALS_7D_CTE,
    ARRIVALS_DAILY_CTE,
    CONGESTION_HISTORY_CTE,
    CONGESTION_LIVE_CTE,
)

HOME_COUNTRY = "MY"


def _ranked(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank`` 1..k."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *columns)


def _one_row(spark: SparkSession, **values: Column) -> DataFrame:
    """A single row whose columns are the given scalar expressions."""
    return spark.range(1).select(*[v.alias(k) for k, v in values.items()])


# congestion ---------------------------------------------------------------

def busy_airports(congestion: DataFrame) -> DataFrame:
    return congestion.where(F.col("aircraft_within_50km") > 0)


def busiest_airport(congestion: DataFrame) -> DataFrame:
    """The airport with the greatest count, ties to the smallest ident."""
    return congestion.orderBy(
        F.col("aircraft_within_50km").desc(), F.col("ident").asc_nulls_last()
    ).limit(1).select("ident", "name", "iata_code", "aircraft_within_50km")


def top_congested(congestion: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("aircraft_within_50km").desc(), F.col("ident").asc_nulls_last()]
    return _ranked(busy_airports(congestion), order, k,
                   ["ident", "name", "iata_code", "aircraft_within_50km"])


def peak_congestion(history: DataFrame, key: str = "iata_code") -> DataFrame:
    """Highest per-snapshot count per series key (NULLs form one group)."""
    return history.groupBy(key).agg(F.max("aircraft_within_50km").alias("peak"))


def top_series(history: DataFrame, k: int = 6, key: str = "iata_code") -> DataFrame:
    """Full series of the ``k`` keys with the highest peak, zero peaks allowed.

    The chosen keys are at most ``k`` rows, so broadcasting them is bounded.
    A NULL key is matched null-safely, as a group of its own.
    """
    chosen = peak_congestion(history, key).orderBy(
        F.col("peak").desc(), F.col(key).asc_nulls_last()
    ).limit(k).select(F.col(key).alias("_key"))
    return history.join(F.broadcast(chosen), history[key].eqNullSafe(chosen["_key"]), "left_semi")


def active_series(history: DataFrame, key: str = "iata_code") -> DataFrame:
    """Full series of the keys whose peak is above zero; NULL keys never match."""
    active = peak_congestion(history, key).where(
        (F.col("peak") > 0) & F.col(key).isNotNull()
    ).select(F.col(key).alias("_key"))
    return history.join(sized_broadcast(active), F.col(key) == F.col("_key"), "left_semi")


# origins ------------------------------------------------------------------

def origin_totals(routes: DataFrame) -> DataFrame:
    totals = routes.groupBy("origin_ident", "origin_name", "origin_country", "is_international").agg(
        F.sum("flights").cast("long").alias("flights")
    )
    return totals.select(
        "origin_ident", "origin_name", "origin_country", "is_international", "flights",
        F.concat(F.col("origin_name"), F.lit(" ("), F.col("origin_country"), F.lit(")")).alias("label"),
        F.when(F.col("is_international"), F.lit("International")).otherwise(F.lit("Domestic")).alias(
            "flight_type"
        ),
    )


def top_origins(routes: DataFrame, k: int = 15) -> DataFrame:
    order = [F.col("flights").desc(), F.col("origin_ident").asc_nulls_last()]
    return _ranked(origin_totals(routes), order, k,
                   ["origin_ident", "label", "flight_type", "flights"])


def country_totals(routes: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    totals = routes.groupBy("origin_country").agg(F.sum("flights").cast("long").alias("flights"))
    return totals.select(
        "origin_country", "flights",
        F.when(F.col("origin_country") == country, F.lit(f"{country} (Domestic)"))
        .otherwise(F.col("origin_country"))
        .alias("label"),
    )


def top_countries(routes: DataFrame, k: int = 12, country: str = HOME_COUNTRY) -> DataFrame:
    order = [F.col("flights").desc(), F.col("origin_country").asc_nulls_last()]
    return _ranked(country_totals(routes, country), order, k, ["origin_country", "label", "flights"])


def busiest_route(routes: DataFrame) -> DataFrame:
    return routes.orderBy(
        F.col("flights").desc(), F.col("arrival_airport_icao").asc_nulls_last(),
        F.col("origin_ident").asc_nulls_last(), F.col("arrival_airport_name").asc_nulls_last(),
    ).limit(1).select(
        "arrival_airport_icao", "arrival_airport_name", "origin_ident", "origin_name",
        "origin_country", "flights",
    )


def international_split(spark: SparkSession, routes: DataFrame) -> DataFrame:
    """One row: routes, known / international / domestic flights and whole
    percentages (half to even); NULL percentages when nothing is known."""
    sums = routes.agg(
        F.count(F.lit(1)).alias("routes"),
        F.coalesce(F.sum("flights"), F.lit(0)).cast("long").alias("known_flights"),
        F.coalesce(F.sum(F.when(F.col("is_international"), F.col("flights"))), F.lit(0))
        .cast("long").alias("international_flights"),
        F.coalesce(F.sum(F.when(~F.col("is_international"), F.col("flights"))), F.lit(0))
        .cast("long").alias("domestic_flights"),
    )
    pct = F.when(F.col("known_flights") == 0, F.lit(None).cast("long")).otherwise(
        F.bround(F.lit(100.0) * F.col("international_flights") / F.col("known_flights"), 0).cast("long")
    )
    return sums.withColumn("international_pct", pct).withColumn(
        "domestic_pct", F.lit(100).cast("long") - F.col("international_pct")
    )


# airports and distances --------------------------------------------------

def airport_counts(home: DataFrame) -> DataFrame:
    return home.agg(
        F.count(F.lit(1)).alias("airports"),
        F.count_if(F.col("has_scheduled_service")).alias("scheduled"),
    )


def airports_by_type(home: DataFrame) -> DataFrame:
    return home.groupBy("airport_type").agg(F.count(F.lit(1)).alias("airports"))


def airport_bounds(home: DataFrame) -> DataFrame:
    return home.agg(
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
    )


def distance_stats(distances: DataFrame) -> DataFrame:
    return distances.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("distance_km").alias("min_km"),
        F.max("distance_km").alias("max_km"),
        F.bround(F.avg("distance_km"), 1).alias("mean_km"),
    )


def extreme_pairs(distances: DataFrame, k: int = 5) -> DataFrame:
    cols = ["airport_a", "airport_a_name", "airport_b", "airport_b_name", "distance_km"]
    ties = [F.col("airport_a").asc(), F.col("airport_b").asc()]
    closest = _ranked(distances, [F.col("distance_km").asc()] + ties, k, cols)
    farthest = _ranked(distances, [F.col("distance_km").desc()] + ties, k, cols)
    return closest.select(F.lit("closest").alias("kind"), "*").unionByName(
        farthest.select(F.lit("farthest").alias("kind"), "*")
    )


def pair_members(distances: DataFrame) -> DataFrame:
    return distances.select(
        F.explode(F.array("airport_a_name", "airport_b_name")).alias("name")
    ).distinct()


def symmetric_pairs(distances: DataFrame) -> DataFrame:
    """Each pair in both directions: the long form of the distance matrix."""
    both = F.array(
        F.struct(F.col("airport_a").alias("from_airport"), F.col("airport_a_name").alias("from_name"),
                 F.col("airport_b").alias("to_airport"), F.col("airport_b_name").alias("to_name"),
                 F.col("distance_km")),
        F.struct(F.col("airport_b").alias("from_airport"), F.col("airport_b_name").alias("from_name"),
                 F.col("airport_a").alias("to_airport"), F.col("airport_a_name").alias("to_name"),
                 F.col("distance_km")),
    )
    return distances.select(F.inline(both))


def distances_from(distances: DataFrame, airport: str) -> DataFrame:
    a = distances.where(F.col("airport_a") == airport).select(
        F.col("airport_b").alias("to_airport"), F.col("airport_b_name").alias("to_name"), "distance_km"
    )
    b = distances.where(F.col("airport_b") == airport).select(
        F.col("airport_a").alias("to_airport"), F.col("airport_a_name").alias("to_name"), "distance_km"
    )
    return a.unionByName(b)


def label_pairs(distances: DataFrame, home: DataFrame) -> DataFrame:
    """Distance pairs with a short label per end: IATA code, else the ident."""
    codes = sized_broadcast(home.select(F.col("ident").alias("_ident"), F.col("iata_code").alias("_iata")))
    a = codes.select(F.col("_ident").alias("_a_ident"), F.col("_iata").alias("_a_iata"))
    b = codes.select(F.col("_ident").alias("_b_ident"), F.col("_iata").alias("_b_iata"))
    joined = distances.join(a, F.col("airport_a") == F.col("_a_ident"), "left").join(
        b, F.col("airport_b") == F.col("_b_ident"), "left"
    )
    return joined.select(
        "airport_a", "airport_a_name", "airport_b", "airport_b_name", "distance_km",
        code_or_ident("_a_iata", "airport_a").alias("iata_a"),
        code_or_ident("_b_iata", "airport_b").alias("iata_b"),
    )


def distance_matrix(labelled: DataFrame) -> DataFrame:
    """Square matrix, one column per airport, rows sorted, missing cells 0.0.

    Columns are named by label; airports that share a label have their ident
    behind it.  The pivot needs its column names up front: they are fetched
    once and grow with the airports, like the matrix itself.
    """
    ends = labelled.select(F.inline(F.array(
        F.struct(F.col("airport_a").alias("ident"), F.col("iata_a").alias("label")),
        F.struct(F.col("airport_b").alias("ident"), F.col("iata_b").alias("label")),
    ))).distinct()
    names = ends.groupBy("label").agg(F.collect_list("ident").alias("idents")).select(
        F.explode("idents").alias("ident"),
        F.col("label"), (F.size("idents") > 1).alias("shared"))
    names = names.select("ident", F.when(F.col("shared"), F.concat_ws(" ", "label", "ident")).otherwise(F.col("label")).alias("label"))
    a, b = (sized_broadcast(names.select(F.col("ident").alias(f"airport_{k}"), F.col("label").alias(f"label_{k}"))) for k in "ab")
    long_form = labelled.join(a, "airport_a").join(b, "airport_b").select(F.inline(F.array(
        F.struct(F.col("label_a").alias("from_label"), F.col("label_b").alias("to_label"), "distance_km"),
        F.struct(F.col("label_b").alias("from_label"), F.col("label_a").alias("to_label"), "distance_km"),
    )))
    labels = [r[0] for r in long_form.select("to_label").distinct().orderBy("to_label").collect()]
    matrix = long_form.groupBy("from_label").pivot("to_label", labels).agg(F.first("distance_km"))
    return matrix.fillna(0.0, subset=labels).orderBy("from_label")


def with_names(long_form: DataFrame, labelled: DataFrame) -> DataFrame:
    """Names for the labels of a long-form matrix (``from_label``, ``to_label``).

    The label-to-name map is built from both ends of the labelled pairs and
    broadcast behind a size check; a label without a name maps to itself.
    """
    names = labelled.select(F.col("iata_a").alias("_label"), F.col("airport_a_name").alias("_name")).unionByName(
        labelled.select(F.col("iata_b").alias("_label"), F.col("airport_b_name").alias("_name"))
    ).groupBy("_label").agg(F.min("_name").alias("_name"))
    names = sized_broadcast(names)
    out = long_form
    for side in ("from", "to"):
        m = names.select(F.col("_label").alias(f"_{side}_label"), F.col("_name").alias(f"_{side}_name"))
        out = out.join(m, F.col(f"{side}_label") == F.col(f"_{side}_label"), "left").withColumn(
            f"{side}_name", F.coalesce(F.col(f"_{side}_name"), F.col(f"{side}_label"))
        ).drop(f"_{side}_label", f"_{side}_name")
    return out


# arrivals -----------------------------------------------------------------

def distinct_arrival_dates(daily: DataFrame) -> DataFrame:
    return daily.select("arrival_date").distinct()


def drop_edge_days(daily: DataFrame, min_days: int = 4) -> DataFrame:
    """Drop the first and last date of the whole table when it spans at
    least ``min_days`` distinct dates (edge days are usually partial)."""
    span = daily.select(F.struct(
        F.min("arrival_date").alias("first"), F.max("arrival_date").alias("last"),
        F.count_distinct("arrival_date").alias("days"),
    )).scalar()
    keep = (span["days"] < min_days) | (
        (F.col("arrival_date") != span["first"]) & (F.col("arrival_date") != span["last"])
    )
    return daily.where(keep)


# one-row summaries --------------------------------------------------------

def run_metadata(spark: SparkSession, raw_states: DataFrame, arrivals_7d: DataFrame, as_of: int) -> DataFrame:
    return _one_row(
        spark,
        generated_at_utc=utc_text(F.lit(as_of).cast("long")),
        arrivals_available=arrivals_7d.select((F.count(F.lit(1)) > 0).alias("a")).scalar(),
        aircraft_source=F.coalesce(raw_states.select(F.min("source")).scalar(), F.lit("unknown")),
    )


def headline(spark: SparkSession, home: DataFrame, distances: DataFrame, arrivals_7d: DataFrame,
             congestion: DataFrame) -> DataFrame:
    """One row; each source is read by a single scalar subquery."""
    counts = home.select(F.struct(
        F.count(F.lit(1)).alias("airports"), F.count_if(F.col("has_scheduled_service")).alias("scheduled"),
    )).scalar()
    top = busiest_airport(congestion).where(F.col("aircraft_within_50km") > 0).select(
        F.struct("iata_code", "aircraft_within_50km")
    ).scalar()
    return _one_row(
        spark,
        airports=counts["airports"],
        scheduled=counts["scheduled"],
        pairs=distances.select(F.count(F.lit(1))).scalar(),
        arrivals_7d_total=F.coalesce(
            arrivals_7d.select(F.sum("arrivals_7d")).scalar(), F.lit(0)
        ).cast("long"),
        busiest_iata_code=top["iata_code"],
        busiest_aircraft=top["aircraft_within_50km"],
    )


def distinct_sources(raw_states: DataFrame) -> DataFrame:
    return raw_states.where(F.col("source").isNotNull()).select("source").distinct()


# Equivalent SQL (DuckDB dialect) for the reports, over the raw tables.
_A = (STAGED_AIRPORTS_SQL,)
_DIST = (STAGED_AIRPORTS_SQL, AIRPORT_DISTANCES_CTE)
_LIVE = (STAGED_AIRPORTS_SQL, STAGED_STATES_SQL, CONGESTION_LIVE_CTE)
_HIST = (STAGED_AIRPORTS_SQL, STAGED_STATE_HISTORY_SQL, CONGESTION_HISTORY_CTE)
_ROUTES = (STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, ARRIVAL_ORIGINS_CTE)
_PEAKS = """
peaks AS (SELECT iata_code, max(aircraft_within_50km) AS peak FROM congestion_hist GROUP BY iata_code)
"""
_ORIGIN_TOTALS = """
origin_totals AS (
    SELECT origin_ident, origin_name, origin_country, is_international,
           CAST(sum(flights) AS BIGINT) AS flights,
           origin_name || ' (' || origin_country || ')' AS label,
           CASE WHEN is_international THEN 'International' ELSE 'Domestic' END AS flight_type
    FROM routes GROUP BY origin_ident, origin_name, origin_country, is_international
)
"""
_COUNTRY_TOTALS = """
country_totals AS (
    SELECT origin_country, CAST(sum(flights) AS BIGINT) AS flights,
           CASE WHEN origin_country = 'MY' THEN 'MY (Domestic)' ELSE origin_country END AS label
    FROM routes GROUP BY origin_country
)
"""
_LABELS = """
labelled AS (
    SELECT p.*,
           CASE WHEN da.iata_code IS NULL OR da.iata_code = '' THEN p.airport_a ELSE da.iata_code END AS iata_a,
           CASE WHEN db.iata_code IS NULL OR db.iata_code = '' THEN p.airport_b ELSE db.iata_code END AS iata_b
    FROM distances p LEFT JOIN dim da ON da.ident = p.airport_a LEFT JOIN dim db ON db.ident = p.airport_b
)
"""

PAIR_MEMBERS_SQL = with_ctes(*_DIST, """
SELECT DISTINCT name FROM (
    SELECT airport_a_name AS name FROM distances UNION ALL SELECT airport_b_name FROM distances)
""")
BUSY_AIRPORTS_SQL = with_ctes(*_LIVE, "SELECT * FROM congestion WHERE aircraft_within_50km > 0")
BUSIEST_AIRPORT_SQL = with_ctes(*_LIVE, """
SELECT ident, name, iata_code, aircraft_within_50km FROM congestion
ORDER BY aircraft_within_50km DESC, ident ASC LIMIT 1
""")
TOP_CONGESTED_SQL = with_ctes(*_LIVE, """
SELECT CAST(row_number() OVER (ORDER BY aircraft_within_50km DESC, ident ASC) AS INTEGER) AS rank,
       ident, name, iata_code, aircraft_within_50km
FROM congestion WHERE aircraft_within_50km > 0
ORDER BY aircraft_within_50km DESC, ident ASC LIMIT 10
""")
PEAK_CONGESTION_SQL = with_ctes(*_HIST, _PEAKS, "SELECT * FROM peaks")
TOP_SERIES_SQL = with_ctes(*_HIST, _PEAKS, """
SELECT h.* FROM congestion_hist h
WHERE h.iata_code IN (SELECT iata_code FROM (
        SELECT iata_code FROM peaks ORDER BY peak DESC, iata_code ASC NULLS LAST LIMIT 6) t
        WHERE iata_code IS NOT NULL)
   OR (h.iata_code IS NULL AND EXISTS (SELECT 1 FROM (
        SELECT iata_code FROM peaks ORDER BY peak DESC, iata_code ASC NULLS LAST LIMIT 6) t
        WHERE iata_code IS NULL))
""")
ACTIVE_SERIES_SQL = with_ctes(*_HIST, _PEAKS, """
SELECT h.* FROM congestion_hist h
WHERE h.iata_code IN (SELECT iata_code FROM peaks WHERE peak > 0 AND iata_code IS NOT NULL)
""")
ORIGIN_TOTALS_SQL = with_ctes(*_ROUTES, _ORIGIN_TOTALS, "SELECT * FROM origin_totals")
TOP_ORIGINS_SQL = with_ctes(*_ROUTES, _ORIGIN_TOTALS, """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin_ident ASC) AS INTEGER) AS rank,
       origin_ident, label, flight_type, flights
FROM origin_totals ORDER BY flights DESC, origin_ident ASC LIMIT 15
""")
COUNTRY_TOTALS_SQL = with_ctes(*_ROUTES, _COUNTRY_TOTALS, "SELECT * FROM country_totals")
TOP_COUNTRIES_SQL = with_ctes(*_ROUTES, _COUNTRY_TOTALS, """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin_country ASC NULLS LAST) AS INTEGER) AS rank,
       origin_country, label, flights
FROM country_totals ORDER BY flights DESC, origin_country ASC NULLS LAST LIMIT 12
""")
BUSIEST_ROUTE_SQL = with_ctes(*_ROUTES, """
SELECT arrival_airport_icao, arrival_airport_name, origin_ident, origin_name, origin_country, flights
FROM routes
ORDER BY flights DESC, arrival_airport_icao ASC, origin_ident ASC, arrival_airport_name ASC NULLS LAST
LIMIT 1
""")
INTERNATIONAL_SPLIT_SQL = with_ctes(*_ROUTES, """
SELECT routes, known_flights, international_flights, domestic_flights,
       CAST(CASE WHEN known_flights = 0 THEN NULL
            ELSE round_even(100.0 * international_flights / known_flights, 0) END AS BIGINT)
           AS international_pct,
       CAST(100 - CASE WHEN known_flights = 0 THEN NULL
            ELSE round_even(100.0 * international_flights / known_flights, 0) END AS BIGINT)
           AS domestic_pct
FROM (
    SELECT count(*) AS routes,
           CAST(coalesce(sum(flights), 0) AS BIGINT) AS known_flights,
           CAST(coalesce(sum(flights) FILTER (WHERE is_international), 0) AS BIGINT) AS international_flights,
           CAST(coalesce(sum(flights) FILTER (WHERE NOT is_international), 0) AS BIGINT) AS domestic_flights
    FROM routes) s
""")
AIRPORT_COUNTS_SQL = with_ctes(*_A, """
SELECT count(*) AS airports, count(*) FILTER (WHERE has_scheduled_service) AS scheduled FROM dim
""")
AIRPORTS_BY_TYPE_SQL = with_ctes(*_A, "SELECT airport_type, count(*) AS airports FROM dim GROUP BY 1")
AIRPORT_BOUNDS_SQL = with_ctes(*_A, """
SELECT min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude FROM dim
""")
DISTANCE_STATS_SQL = with_ctes(*_DIST, """
SELECT count(*) AS pairs, min(distance_km) AS min_km, max(distance_km) AS max_km,
       round_even(avg(distance_km), 1) AS mean_km FROM distances
""")
EXTREME_PAIRS_SQL = with_ctes(*_DIST, """
SELECT * FROM (
    SELECT 'closest' AS kind,
           CAST(row_number() OVER (ORDER BY distance_km ASC, airport_a, airport_b) AS INTEGER) AS rank,
           airport_a, airport_a_name, airport_b, airport_b_name, distance_km FROM distances)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
    SELECT 'farthest' AS kind,
           CAST(row_number() OVER (ORDER BY distance_km DESC, airport_a, airport_b) AS INTEGER) AS rank,
           airport_a, airport_a_name, airport_b, airport_b_name, distance_km FROM distances)
WHERE rank <= 5
""")
SYMMETRIC_PAIRS_SQL = with_ctes(*_DIST, """
SELECT airport_a AS from_airport, airport_a_name AS from_name, airport_b AS to_airport,
       airport_b_name AS to_name, distance_km FROM distances
UNION ALL
SELECT airport_b, airport_b_name, airport_a, airport_a_name, distance_km FROM distances
""")
DISTANCES_FROM_SQL = with_ctes(*_DIST, """
SELECT airport_b AS to_airport, airport_b_name AS to_name, distance_km FROM distances WHERE airport_a = 'WKHB'
UNION ALL
SELECT airport_a, airport_a_name, distance_km FROM distances WHERE airport_b = 'WKHB'
""")
LABEL_PAIRS_SQL = with_ctes(*_DIST, _LABELS, "SELECT * FROM labelled")
DISTINCT_ARRIVAL_DATES_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, ARRIVALS_DAILY_CTE,
                                       "SELECT DISTINCT arrival_date FROM arrivals_daily")
DROP_EDGE_DAYS_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, ARRIVALS_DAILY_CTE, """
SELECT d.* FROM arrivals_daily d,
     (SELECT min(arrival_date) AS lo, max(arrival_date) AS hi, count(DISTINCT arrival_date) AS n
      FROM arrivals_daily) s
WHERE s.n < 4 OR (d.arrival_date <> s.lo AND d.arrival_date <> s.hi)
""")
RUN_METADATA_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_ARRIVALS_SQL, ARRIVALS_7D_CTE, """
SELECT strftime(make_timestamp(CAST(1767225600 AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS generated_at_utc,
       (SELECT count(*) > 0 FROM arrivals_7d) AS arrivals_available,
       coalesce((SELECT min(source) FROM aircraft_states), 'unknown') AS aircraft_source
""")
_TOP = """
top AS (
    SELECT iata_code, aircraft_within_50km FROM congestion
    ORDER BY aircraft_within_50km DESC, ident ASC LIMIT 1
)
"""
HEADLINE_SQL = with_ctes(STAGED_AIRPORTS_SQL, STAGED_STATES_SQL, STAGED_ARRIVALS_SQL,
                         AIRPORT_DISTANCES_CTE, CONGESTION_LIVE_CTE, ARRIVALS_7D_CTE, _TOP, """
SELECT (SELECT count(*) FROM dim) AS airports,
       (SELECT count(*) FILTER (WHERE has_scheduled_service) FROM dim) AS scheduled,
       (SELECT count(*) FROM distances) AS pairs,
       (SELECT CAST(coalesce(sum(arrivals_7d), 0) AS BIGINT) FROM arrivals_7d) AS arrivals_7d_total,
       (SELECT iata_code FROM top WHERE aircraft_within_50km > 0) AS busiest_iata_code,
       (SELECT aircraft_within_50km FROM top WHERE aircraft_within_50km > 0) AS busiest_aircraft
""")
DISTINCT_SOURCES_SQL = "SELECT DISTINCT source FROM aircraft_states WHERE source IS NOT NULL"
