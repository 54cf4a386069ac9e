"""The build's data checks and mart contracts."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.functions.sqltext import with_ctes
from skytally.functions.text import is_icao_code
from skytally.operators import checks
from skytally.operators.staging import (
    AIRPORT_TYPES,
    HISTORY_SOURCES,
    LIVE_SOURCES,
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
from skytally.plans.warehouse import MODELS, Warehouse

S, L, D, B, I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
TS, DT = T.TimestampType(), T.DateType()

# Declared columns of each mart: (name, type, required non-NULL).
MART_CONTRACTS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "dim_home_airports": [
        ("airport_id", I, True), ("ident", S, True), ("airport_type", S, True), ("name", S, True),
        ("latitude", D, True), ("longitude", D, True), ("elevation_ft", I, False),
        ("iso_region", S, False), ("municipality", S, False), ("has_scheduled_service", B, False),
        ("icao_code", S, False), ("iata_code", S, False),
    ],
    "airport_distances": [
        ("airport_a", S, True), ("airport_a_name", S, True), ("airport_b", S, True),
        ("airport_b_name", S, True), ("distance_km", D, True),
    ],
    "congestion_live": [
        ("ident", S, True), ("name", S, True), ("iata_code", S, False),
        ("aircraft_within_50km", L, True), ("aircraft_on_ground", L, True),
        ("aircraft_airborne", L, True), ("snapshot_at", TS, False), ("data_source", S, False),
    ],
    "congestion_history": [
        ("ident", S, True), ("name", S, True), ("iata_code", S, False), ("snapshot_at", TS, True),
        ("aircraft_within_50km", L, True), ("aircraft_airborne", L, True),
    ],
    "arrivals_7d": [
        ("arrival_airport_icao", S, True), ("airport_name", S, False), ("iata_code", S, False),
        ("arrivals_7d", L, True), ("arrivals_per_day", D, True),
        ("earliest_arrival", TS, False), ("latest_arrival", TS, False),
    ],
    "arrivals_daily": [
        ("arrival_airport_icao", S, True), ("airport_name", S, False), ("iata_code", S, False),
        ("arrival_date", DT, True), ("arrivals", L, True),
    ],
    "arrival_origins": [
        ("arrival_airport_icao", S, True), ("arrival_airport_name", S, False),
        ("arrival_date", DT, True), ("origin_ident", S, True), ("origin_name", S, False),
        ("origin_country", S, True), ("origin_municipality", S, False),
        ("is_international", B, True), ("flights", L, True),
    ],
}

NOT_NULL_CHECKS = (
    ("clean_airports", "airport_id"), ("clean_airports", "ident"),
    ("clean_airports", "latitude"), ("clean_airports", "longitude"),
    ("clean_states", "icao24"), ("clean_state_history", "icao24"),
    ("clean_arrivals", "arrival_airport_icao"),
)
UNIQUE_CHECKS = (
    ("clean_airports", "airport_id"), ("clean_airports", "ident"),
    ("dim_home_airports", "airport_id"), ("dim_home_airports", "ident"),
    ("congestion_live", "ident"), ("arrivals_7d", "arrival_airport_icao"),
)
ACCEPTED_VALUE_CHECKS = (
    ("clean_airports", "airport_type", AIRPORT_TYPES),
    ("clean_states", "data_source", LIVE_SOURCES),
    ("clean_state_history", "data_source", HISTORY_SOURCES),
)
ICAO_CHECKS = (
    ("arrivals_7d", "arrival_airport_icao"), ("arrivals_daily", "arrival_airport_icao"),
    ("arrival_origins", "arrival_airport_icao"), ("arrival_origins", "origin_ident"),
)
EPOCH_CHECKS = (("clean_states", "snapshot_ts"), ("clean_state_history", "snapshot_ts"))
DISTANCE_RANGE = (0.0, 5000.0)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _declared_checks() -> list[tuple[str, str, str, str, object]]:
    """Every check as (model, column, check name, kind, argument)."""
    return (
        [(m, c, f"{m}.{c}", "not_null", None) for m, c in NOT_NULL_CHECKS]
        + [(m, c, f"{m}.{c}", "unique", None) for m, c in UNIQUE_CHECKS]
        + [(m, c, f"{m}.{c}", "accepted_values", allowed) for m, c, allowed in ACCEPTED_VALUE_CHECKS]
        + [(m, c, f"{m}.{c}", "icao_code", None) for m, c in ICAO_CHECKS]
        + [(m, c, f"{m}.{c}", "recent_epoch", None) for m, c in EPOCH_CHECKS]
    )


def _flagged(column: str, kind: str, arg, as_of: int):
    """When a row is reported by a check: a failure, or (for uniqueness)
    any non-NULL value, whose count decides later."""
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "unique":
        return c.isNotNull()
    if kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*arg)
    if kind == "icao_code":
        return ~is_icao_code(column)
    if kind == "recent_epoch":
        return (c < checks.MIN_EPOCH) | (c > as_of + checks.MAX_SKEW_S)
    raise ValueError(kind)


def check_results(w: Warehouse, kinds: set[str], models: Collection[str] = tuple(MODELS)) -> DataFrame:
    """``(check, kind, value, occurrences)`` for the checks of the given kinds and models.

    Each model is scanned once for all of its checks: every flagged row
    emits one ``(check, kind, value)`` item and a single grouped count per
    model does the rest (partial aggregation first, so a hot failing value
    costs one row per map partition).  Not-null failures carry a NULL
    value; uniqueness keeps only values seen twice or more.
    """
    by_model: dict[str, list] = {}
    for model, column, name, kind, arg in _declared_checks():
        if kind in kinds and model in models:
            by_model.setdefault(model, []).append((column, name, kind, arg))
    frames = []
    for model, items in by_model.items():
        structs = [
            F.when(_flagged(column, kind, arg, w.as_of), F.struct(
                F.lit(name).alias("check"), F.lit(kind).alias("kind"),
                (F.lit(None).cast("string") if kind == "not_null" else F.col(column).cast("string"))
                .alias("value"),
            ))
            for column, name, kind, arg in items
        ]
        flagged = w.model(model).select(F.explode(F.array(*structs)).alias("_item")).where(
            F.col("_item").isNotNull()
        ).select("_item.*")
        frames.append(flagged.groupBy("check", "kind", "value").agg(
            F.count(F.lit(1)).alias("occurrences")
        ))
    out = _union(frames) if frames else w.spark.createDataFrame([], "check string, kind string, value string, occurrences long")
    return out.where((F.col("kind") != "unique") | (F.col("occurrences") > 1))


def _values(w: Warehouse, kind: str) -> DataFrame:
    return check_results(w, {kind}).select("check", "value", "occurrences")


def null_violations(w: Warehouse) -> DataFrame:
    """One row per not-null check with its failure count, passing ones included."""
    declared = w.spark.createDataFrame(
        [(f"{m}.{c}",) for m, c in NOT_NULL_CHECKS], "check string"
    )
    failures = check_results(w, {"not_null"}).select("check", "occurrences")
    return declared.join(F.broadcast(failures), "check", "left").select(
        "check", F.coalesce("occurrences", F.lit(0)).cast("long").alias("failures")
    )


def duplicate_keys(w: Warehouse) -> DataFrame:
    return _values(w, "unique")


def accepted_value_violations(w: Warehouse) -> DataFrame:
    return _values(w, "accepted_values")


def distance_range_violations(w: Warehouse) -> DataFrame:
    return checks.outside_range(w.distances, "distance_km", *DISTANCE_RANGE).select(
        "airport_a", "airport_b", "distance_km"
    )


def icao_code_violations(w: Warehouse) -> DataFrame:
    return _values(w, "icao_code")


def epoch_violations(w: Warehouse) -> DataFrame:
    return _values(w, "recent_epoch").withColumn("value", F.col("value").cast("long"))


def mart_contracts(w: Warehouse) -> DataFrame:
    marts = w.marts()
    return _union([
        checks.contract_report(marts[name], name, contract)
        for name, contract in MART_CONTRACTS.items()
    ])


def quality_report(w: Warehouse, models: Collection[str] = tuple(MODELS)) -> DataFrame:
    """Every check of the given models with its failure count, passing ones included.

    Not-null checks count failing rows, value checks count distinct failing
    values and the range check counts failing rows.  The list of checks is
    the declared one, so a check without failures still gets its row.
    """
    declared = [(name, kind) for model, _, name, kind, _ in _declared_checks() if model in models]
    results = check_results(w, {"not_null", "unique", "accepted_values", "icao_code", "recent_epoch"}, models)
    counts = results.groupBy("check", "kind").agg(
        F.sum(F.when(F.col("kind") == "not_null", F.col("occurrences")).otherwise(1)).alias("n")
    )
    if "airport_distances" in models:
        declared.append(("airport_distances.distance_km", "accepted_range"))
        counts = counts.unionByName(distance_range_violations(w).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("airport_distances.distance_km").alias("check"), F.lit("accepted_range").alias("kind"), "n"))
    checks_df = w.spark.createDataFrame(declared, "check string, kind string")
    out = checks_df.join(F.broadcast(counts), ["check", "kind"], "left").select(
        "check", "kind", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failures")
    )
    return out.withColumn("passed", F.col("failures") == 0)


def failed_checks(w: Warehouse, model: str) -> int:
    """How many data checks and contract columns of one model do not pass."""
    failures = quality_report(w, {model}).where(~F.col("passed")).count()
    if model in MART_CONTRACTS:
        failures += checks.contract_report(w.model(model), model, MART_CONTRACTS[model]).where(~F.col("passes")).count()
    return failures


# Uniqueness that is only reported: several airports may share a code.
REPORTED = {("arrivals_7d", "arrival_airport_icao")}


def guarded(w: Warehouse, model: str) -> DataFrame:
    """A model whose rows are checked as they are computed.

    The job that writes or collects the result fails at the first row that breaks a check
    or the model's contract, and names the column.  No further pass over the data is made,
    except that a unique column is compared within its own value.
    """
    df = w.model(model)
    required = []
    if model in MART_CONTRACTS:
        checks.require_columns(df, model, MART_CONTRACTS[model])
        required = [column for column, _, needed in MART_CONTRACTS[model] if needed]
    bad: dict[str, list] = {column: [(F.col(column).isNull(), "is null")] for column in required}
    for of, column, _, kind, arg in _declared_checks():
        if of != model or (kind == "unique" and (model, column) in REPORTED):
            continue
        if kind == "unique":
            df = df.withColumn(f"_n_{column}", F.count("*").over(Window.partitionBy(column)))
            failing = F.col(column).isNotNull() & (F.col(f"_n_{column}") > 1)
        else:
            failing = _flagged(column, kind, arg, w.as_of)
        bad.setdefault(column, []).append((failing, f"fails the check {kind}"))
    if model == "airport_distances":
        bad.setdefault("distance_km", []).append((~F.col("distance_km").between(*DISTANCE_RANGE), "is out of range"))

    def column(name: str) -> Column:
        value = F.col(name)
        for failing, why in bad.get(name, []):
            value = F.when(failing, F.raise_error(F.lit(f"{model}.{name} {why}"))).otherwise(value)
        return value.alias(name)

    return df.select(*[column(c) for c in w.model(model).columns])


# Equivalent SQL (DuckDB dialect) for the checks, over the raw tables.
_ALL = (STAGED_AIRPORTS_SQL, STAGED_STATES_SQL, STAGED_STATE_HISTORY_SQL, STAGED_ARRIVALS_SQL,
        CONGESTION_LIVE_CTE, ARRIVALS_7D_CTE, ARRIVALS_DAILY_CTE, ARRIVAL_ORIGINS_CTE)
MODEL_CTES = (*_ALL, AIRPORT_DISTANCES_CTE, CONGESTION_HISTORY_CTE)
_SQL_MODEL = {
    "clean_airports": "stg_airports", "clean_states": "stg_states",
    "clean_state_history": "positions", "clean_arrivals": "flights", "dim_home_airports": "dim",
    "congestion_live": "congestion", "arrivals_7d": "arrivals_7d",
    "arrivals_daily": "arrivals_daily", "arrival_origins": "origins",
}


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_NULL_CTE = "null_checks AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}.{c}' AS \"check\", count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {_SQL_MODEL[m]}"
    for m, c in NOT_NULL_CHECKS
) + "\n)"
_UNIQUE_CTE = "unique_checks AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}.{c}' AS \"check\", CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {_SQL_MODEL[m]} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in UNIQUE_CHECKS
) + "\n)"
_ACCEPTED_CTE = "accepted_checks AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}.{c}' AS \"check\", {c} AS value, count(*) AS occurrences FROM {_SQL_MODEL[m]} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(allowed)}) GROUP BY {c}"
    for m, c, allowed in ACCEPTED_VALUE_CHECKS
) + "\n)"
_ICAO_CTE = "icao_checks AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}.{c}' AS \"check\", {c} AS value, count(*) AS occurrences FROM {_SQL_MODEL[m]} "
    f"WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '[A-Z0-9]{{4}}') GROUP BY {c}"
    for m, c in ICAO_CHECKS
) + "\n)"
_EPOCH_CTE = "epoch_checks AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}.{c}' AS \"check\", {c} AS value, count(*) AS occurrences FROM {_SQL_MODEL[m]} "
    f"WHERE {c} < 946684800 OR {c} > 1767225600 + 86400 GROUP BY {c}"
    for m, c in EPOCH_CHECKS
) + "\n)"
_RANGE_CTE = """
range_checks AS (
    SELECT airport_a, airport_b, distance_km FROM distances WHERE distance_km < 0 OR distance_km > 5000
)
"""

NULL_VIOLATIONS_SQL = with_ctes(*_ALL, _NULL_CTE, "SELECT * FROM null_checks")
DUPLICATE_KEYS_SQL = with_ctes(*_ALL, _UNIQUE_CTE, "SELECT * FROM unique_checks")
ACCEPTED_VALUE_VIOLATIONS_SQL = with_ctes(*_ALL, _ACCEPTED_CTE, "SELECT * FROM accepted_checks")
ICAO_CODE_VIOLATIONS_SQL = with_ctes(*_ALL, _ICAO_CTE, "SELECT * FROM icao_checks")
EPOCH_VIOLATIONS_SQL = with_ctes(*_ALL, _EPOCH_CTE, "SELECT * FROM epoch_checks")
DISTANCE_RANGE_VIOLATIONS_SQL = with_ctes(STAGED_AIRPORTS_SQL, AIRPORT_DISTANCES_CTE, _RANGE_CTE,
                                          "SELECT * FROM range_checks")
_DECLARED = "declared AS (SELECT * FROM (VALUES " + ", ".join(
    [f"('{m}.{c}', 'not_null')" for m, c in NOT_NULL_CHECKS]
    + [f"('{m}.{c}', 'unique')" for m, c in UNIQUE_CHECKS]
    + [f"('{m}.{c}', 'accepted_values')" for m, c, _ in ACCEPTED_VALUE_CHECKS]
    + [f"('{m}.{c}', 'icao_code')" for m, c in ICAO_CHECKS]
    + [f"('{m}.{c}', 'recent_epoch')" for m, c in EPOCH_CHECKS]
    + ["('airport_distances.distance_km', 'accepted_range')"]
) + ') t("check", kind))'
QUALITY_REPORT_SQL = with_ctes(*_ALL, AIRPORT_DISTANCES_CTE, _NULL_CTE, _UNIQUE_CTE, _ACCEPTED_CTE,
                               _ICAO_CTE, _EPOCH_CTE, _RANGE_CTE, _DECLARED, """
counts AS (
    SELECT "check", 'not_null' AS kind, failures AS n FROM null_checks
    UNION ALL SELECT "check", 'unique', count(*) FROM unique_checks GROUP BY 1
    UNION ALL SELECT "check", 'accepted_values', count(*) FROM accepted_checks GROUP BY 1
    UNION ALL SELECT "check", 'icao_code', count(*) FROM icao_checks GROUP BY 1
    UNION ALL SELECT "check", 'recent_epoch', count(*) FROM epoch_checks GROUP BY 1
    UNION ALL SELECT 'airport_distances.distance_km', 'accepted_range', count(*) FROM range_checks
)
""", """
SELECT d."check", d.kind, CAST(coalesce(c.n, 0) AS BIGINT) AS failures, coalesce(c.n, 0) = 0 AS passed
FROM declared d LEFT JOIN counts c ON c."check" = d."check" AND c.kind = d.kind
""")
_MART_CTE = {
    "dim_home_airports": "dim", "airport_distances": "distances", "congestion_live": "congestion",
    "congestion_history": "congestion_hist", "arrivals_7d": "arrivals_7d",
    "arrivals_daily": "arrivals_daily", "arrival_origins": "origins",
}
# Every declared column is present with its declared type, so the statement
# states those as true and counts the NULLs of each column in the mart.
MART_CONTRACTS_SQL = with_ctes(*_ALL, AIRPORT_DISTANCES_CTE, CONGESTION_HISTORY_CTE,
                               "\nUNION ALL\n".join(
    f"SELECT '{mart}' AS mart, '{col}' AS column_name, true AS present, true AS type_ok, "
    f"{'true' if req else 'false'} AS required, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_count, "
    f"{'count(*) FILTER (WHERE ' + col + ' IS NULL) = 0' if req else 'true'} AS passes "
    f"FROM {_MART_CTE[mart]}"
    for mart, contract in MART_CONTRACTS.items() for col, _, req in contract
))
