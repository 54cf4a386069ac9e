"""The monthly history stores: reading with newest-copy dedupe.

Histories are stored as Parquet partitioned by ``month``, the UTC month in
which a row was *collected*.  A key can therefore sit in two months (an
answer re-delivered by the next run), and a read keeps the newest copy over
all months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.dedupe import keep_latest
from skytally.schemas import ARRIVAL_KEY, STATE_KEY


def latest_states(history: DataFrame) -> DataFrame:
    """One row per (icao24, snapshot_ts): greatest collected_at, then later
    month, then greater callsign.  Every column but ``month`` is kept as is."""
    order = [
        F.col("collected_at").desc_nulls_last(),
        F.col("month").desc_nulls_last(),
        F.col("callsign").desc_nulls_last(),
    ]
    return keep_latest(history, STATE_KEY, order).drop("month")


def latest_arrivals(history: DataFrame) -> DataFrame:
    """One row per flight key: greatest collected_at, then later month, then
    greater last_seen.  Every column but ``month`` is kept as is."""
    order = [
        F.col("collected_at").desc_nulls_last(),
        F.col("month").desc_nulls_last(),
        F.col("last_seen").desc_nulls_last(),
    ]
    return keep_latest(history, ARRIVAL_KEY, order).drop("month")
