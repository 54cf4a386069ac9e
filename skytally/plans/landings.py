"""What really landed: repeated flights joined, and each aircraft's landing before a flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.sqltext import with_ctes
from skytally.operators.staging import STAGED_ARRIVALS_SQL


def distinct_landings(flights: DataFrame) -> DataFrame:
    """Flights of one aircraft to one airport that overlap in time, as one landing each.

    The collection stores a flight anew when its departure time is corrected, so one
    landing can be there several times.  In order of departure, a flight starts a new
    landing if it departs after all earlier ones have arrived; chains of overlaps stay together.
    Flights that arrive before they depart, or lack a time or an aircraft, are landings by themselves.
    """
    f = flights.select("icao24", "arrival_airport_icao", "departed_at", "arrived_at")
    sound = F.coalesce((F.col("departed_at") <= F.col("arrived_at")) & F.col("icao24").isNotNull() & F.col("arrival_airport_icao").isNotNull(), F.lit(False))
    order = Window.partitionBy("icao24", "arrival_airport_icao").orderBy("departed_at")
    before = F.max("arrived_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(before.isNull() | (F.col("departed_at") > before), 1).otherwise(0)
    numbered = f.where(sound).withColumn("_first", first).withColumn("_landing", F.sum("_first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("icao24", "arrival_airport_icao", "_landing").agg(
        F.min("departed_at").alias("departed_at"), F.max("arrived_at").alias("arrived_at"), F.count("*").alias("stored_flights")).drop("_landing")
    return joined.unionByName(f.where(~sound).withColumn("stored_flights", F.lit(1).cast("long")))


def previous_landings(flights: DataFrame) -> DataFrame:
    """Where each aircraft had last landed before every flight, and how long before.

    Landings and departures of an aircraft go into one stream in order of time, landings
    first at the same moment, and each departure takes the last landing above it.  So
    there is one shuffle and no join.  A flight that arrives when it departs, or earlier, would
    meet itself; every landing therefore also knows the one before it.
    """
    f = flights.select("icao24", "arrival_airport_icao", "departed_at", "arrived_at", "departure_airport_icao")
    landing = F.struct("arrived_at", "departed_at", "arrival_airport_icao")
    events = f.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_departs")).withColumn(
        "_at", F.when(F.col("_departs") == 1, F.col("departed_at")).otherwise(F.col("arrived_at")))
    # without its time, a landing precedes nothing, while a departure still keeps its row
    events = events.where((F.col("_departs") == 1) | F.col("arrived_at").isNotNull()).withColumn("_landing", F.when(F.col("_departs") == 0, landing))
    stream = Window.partitionBy("icao24").orderBy("_at", "_departs", "departed_at", "arrival_airport_icao")
    above = stream.rowsBetween(Window.unboundedPreceding, -1)
    known = events.withColumn("_before", F.last("_landing", True).over(above))
    both = F.when(F.col("_departs") == 0, F.struct("_landing", "_before"))
    met = known.withColumn("_met", F.last(both, True).over(above)).where("_departs = 1")
    itself = F.col("_met._landing").eqNullSafe(landing)
    last = F.when(F.col("icao24").isNotNull() & F.col("departed_at").isNotNull(), F.when(itself, F.col("_met._before")).otherwise(F.col("_met._landing")))
    found = met.withColumn("_last", last)
    return found.select(
        "icao24", "arrival_airport_icao", "departed_at", "departure_airport_icao", F.col("_last.arrival_airport_icao").alias("previous_airport_icao"),
        (F.unix_seconds("departed_at") - F.unix_seconds("_last.arrived_at")).alias("seconds_since_landing"),
        (F.col("departure_airport_icao") == F.col("_last.arrival_airport_icao")).alias("origin_agrees"))


# Equivalent SQL (DuckDB dialect).
DISTINCT_LANDINGS_SQL = with_ctes(STAGED_ARRIVALS_SQL, """
sound AS (
    SELECT *, max(arrived_at) OVER (PARTITION BY icao24, arrival_airport_icao ORDER BY departed_at
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM flights WHERE departed_at <= arrived_at
),
numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR departed_at > before THEN 1 ELSE 0 END) OVER (
        PARTITION BY icao24, arrival_airport_icao ORDER BY departed_at ROWS UNBOUNDED PRECEDING) AS landing FROM sound
)
""", """
SELECT icao24, arrival_airport_icao, min(departed_at) AS departed_at, max(arrived_at) AS arrived_at, count(*) AS stored_flights
FROM numbered GROUP BY icao24, arrival_airport_icao, landing
UNION ALL SELECT icao24, arrival_airport_icao, departed_at, arrived_at, 1 FROM flights WHERE NOT coalesce(departed_at <= arrived_at, false)
""")

PREVIOUS_LANDINGS_SQL = with_ctes(STAGED_ARRIVALS_SQL, """
pairs AS (
    SELECT f.icao24, f.arrival_airport_icao, f.departed_at, f.departure_airport_icao, p.arrival_airport_icao AS previous,
           p.arrived_at AS landed, p.departed_at AS p_departed
    FROM flights f LEFT JOIN flights p ON p.icao24 = f.icao24 AND p.arrived_at <= f.departed_at
         AND NOT (p.arrival_airport_icao = f.arrival_airport_icao AND p.departed_at = f.departed_at)
)
""", """
SELECT icao24, arrival_airport_icao, departed_at, departure_airport_icao, previous AS previous_airport_icao,
       CAST(epoch(departed_at) - epoch(landed) AS BIGINT) AS seconds_since_landing, departure_airport_icao = previous AS origin_agrees
FROM pairs QUALIFY row_number() OVER (PARTITION BY icao24, arrival_airport_icao, departed_at
    ORDER BY landed DESC NULLS LAST, p_departed DESC NULLS LAST, previous DESC NULLS LAST) = 1
""")
