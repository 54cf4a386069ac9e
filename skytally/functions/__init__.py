"""Column expressions built only from Spark built-in functions."""

from skytally.functions.geo import EARTH_RADIUS_KM, haversine_km
from skytally.functions.text import blank_to_null, code_or_ident, is_icao_code, type_label
from skytally.functions.time import (
    epoch_to_ts,
    local_date,
    minute_text,
    month_of_epoch,
    utc_text,
    week_start,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "haversine_km",
    "blank_to_null",
    "code_or_ident",
    "is_icao_code",
    "type_label",
    "epoch_to_ts",
    "local_date",
    "minute_text",
    "month_of_epoch",
    "utc_text",
    "week_start",
]
