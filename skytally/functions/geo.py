"""Great-circle distance as a JVM-side column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius of the spherical model, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    The inner term can exceed 1 by a rounding error for antipodal points,
    where ``asin`` would give NaN, so it is clamped with ``when``; ``least``
    is not used because it skips NULLs and would turn a missing coordinate
    into a distance.  A NULL coordinate gives a NULL distance.
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin(F.radians(la2 - la1) / 2), 2) + F.cos(F.radians(la1)) * F.cos(
        F.radians(la2)
    ) * F.pow(F.sin(F.radians(lo2 - lo1) / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(radius_km) * 2 * F.asin(F.sqrt(h))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float = EARTH_RADIUS_KM) -> str:
    """The same distance as SQL text, for equivalent queries run elsewhere."""
    h = (
        f"(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))"
    )
    return f"({radius_km} * 2 * asin(sqrt(CASE WHEN {h} > 1.0 THEN 1.0 ELSE {h} END)))"
