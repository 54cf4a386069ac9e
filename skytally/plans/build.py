"""The full build: stage, build the marts, check, enforce contracts, write.

``elt_build`` mirrors one scheduled build run:

1. stage the landed tables (lazy views, also registered as temp views),
2. build the seven marts,
3. run every data check and fail on a broken contract before writing,
4. write each mart as a rebuilt Parquet table,
5. write the dashboard extracts.

``gated_build`` does the same model by model and stops at faults: what is built on
a model that fails its checks is skipped, and the extracts of the build
before stay in place.

Marts are written one by one; each write is one Spark job over the shared,
lazily built plan, and contracts are checked on the same plan first.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.functions.sqltext import with_ctes
from skytally.operators.checks import enforce_contract
from skytally.plans import quality, reports
from skytally.plans.warehouse import MODELS, Warehouse
from skytally.session import remove_own_folder
from skytally.sources import sinks

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
])

# Export order of each extract: counts descending, after time where there is one.
EXTRACT_ORDER = {
    "airports": [("ident", "asc")],
    "congestion": [("aircraft_within_50km", "desc"), ("ident", "asc")],
    "congestion_history": [("snapshot_at", "asc"), ("aircraft_within_50km", "desc"), ("ident", "asc")],
    "arrivals": [("arrivals_7d", "desc"), ("arrival_airport_icao", "asc")],
    "arrivals_daily": [("arrival_date", "asc"), ("arrivals", "desc"), ("arrival_airport_icao", "asc")],
    "distances": [("airport_a", "asc"), ("airport_b", "asc")],
    "arrival_origins": [("flights", "desc"), ("arrival_airport_icao", "asc"), ("origin_ident", "asc")],
    "meta": [],
}


# Extracts with at most a few rows for each home airport, so one output file is
# safe; pairs, routes and time series keep one sorted file per partition.
BOUNDED_EXTRACTS = {"airports", "congestion", "arrivals", "meta"}


def register_views(w: Warehouse) -> None:
    """Staging as session views, for SQL users of the same session."""
    for name, df in {
        "stg_airports": w.airports,
        "stg_aircraft_states": w.states,
        "stg_aircraft_states_history": w.positions,
        "stg_arrivals": w.flights,
    }.items():
        df.createOrReplaceTempView(name)


def extracts(w: Warehouse) -> dict[str, DataFrame]:
    """The dashboard extracts: five marts, labelled distances, routes, metadata."""
    return {
        "airports": w.home,
        "congestion": w.congestion_live,
        "congestion_history": w.congestion_history,
        "arrivals": w.arrivals_7d,
        "arrivals_daily": w.arrivals_daily,
        "distances": reports.label_pairs(w.distances, w.home),
        "arrival_origins": w.route_totals,
        "meta": reports.run_metadata(w.spark, w.raw("aircraft_states", optional=True),
                                     w.arrivals_7d, w.as_of),
    }


def export_extracts(w: Warehouse, out: str) -> DataFrame:
    """Write every extract as a headered CSV folder; returns what was written."""
    written = []
    for name, df in extracts(w).items():
        order = [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last()
                 for c, d in EXTRACT_ORDER.get(name, [])]
        sinks.export_csv(df.orderBy(*order) if order else df, f"{out}/{name}",
                         single_file=name in BOUNDED_EXTRACTS)
        written.append((name, "extract", f"{out}/{name}"))
    return w.spark.createDataFrame(written, SUMMARY_SCHEMA)


# Models computed once per build, in dependency order: staging that feeds
# several marts, then the marts the checks and extracts read again.
SHARED_MODELS = tuple(MODELS.values())


def elt_build(w: Warehouse, out: str) -> DataFrame:
    """Run the whole build into ``out``; returns one row per written table."""
    w.materialise(*SHARED_MODELS)
    register_views(w)
    report = quality.quality_report(w)
    sinks.write_table(report, f"{out}/quality_report")
    written = [("quality_report", "checks", f"{out}/quality_report")]
    for name, mart in w.marts().items():
        enforce_contract(mart, name, quality.MART_CONTRACTS[name])
        sinks.write_table(mart, f"{out}/marts/{name}")
        written.append((name, "mart", f"{out}/marts/{name}"))
    summary = w.spark.createDataFrame(written, SUMMARY_SCHEMA)
    return summary.unionByName(export_extracts(w, f"{out}/extracts"))


# What each mart is built on; staging models stand on landed tables alone.
MODEL_INPUTS = {
    "dim_home_airports": ("clean_airports",),
    "airport_distances": ("dim_home_airports",),
    "congestion_live": ("clean_states", "dim_home_airports"),
    "congestion_history": ("clean_state_history", "dim_home_airports"),
    "arrivals_7d": ("clean_arrivals", "dim_home_airports"),
    "arrivals_daily": ("clean_arrivals", "dim_home_airports"),
    "arrival_origins": ("clean_arrivals", "clean_airports", "dim_home_airports"),
}


def gated_build(w: Warehouse, out: str) -> DataFrame:
    """Build into ``out`` and stop at faults; returns one row per model.

    Each model is written once and checked on the written rows before anything
    is built on them.  A model whose input did not pass is ``skipped`` and never computed.
    Marts that pass become the newest version of ``out/marts/<name>``.  The
    extracts become the newest version of ``out/extracts`` only when all models
    passed; otherwise those of earlier builds stay as they are.

    ``failures`` counts the checks and contract columns that did not pass.  It and
    ``row_count`` are NULL for skipped models.  An empty model can pass.
    """
    rows, passed = [], set()
    for name, attribute in MODELS.items():
        if not passed.issuperset(MODEL_INPUTS.get(name, ())):
            rows.append((name, "skipped", None, None))
            continue
        table = f"{out}/marts/{name}"
        staged = f"{table}/new-{uuid.uuid4().hex[:12]}"
        if name in quality.MART_CONTRACTS:  # written where it is published if it passes
            sinks.write_table(w.model(name), staged)
            w.use_written(attribute, staged)
        else:
            w.materialise(attribute)
        failures = quality.failed_checks(w, name)
        rows.append((name, "failed" if failures else "passed", failures, w.model(name).count()))
        if not failures:
            passed.add(name)
            if name in quality.MART_CONTRACTS:
                w.use_written(attribute, sinks.publish(w.spark, staged, table))
        elif name in quality.MART_CONTRACTS:
            remove_own_folder(w.spark, staged)
    complete = len(passed) == len(MODELS)
    if complete:
        staged = f"{out}/extracts/new-{uuid.uuid4().hex[:12]}"
        export_extracts(w, staged)
        sinks.publish(w.spark, staged, f"{out}/extracts")
    return w.spark.createDataFrame([(*r, complete) for r in rows], "model string, status string, failures bigint, row_count bigint, published boolean")


def extract_profile(w: Warehouse, out: str) -> DataFrame:
    """Write the extracts below ``out``, read the files back and profile every column.

    Each value becomes a row with its column's name, and equal values are counted
    before they move.  So one shuffle gives the figures of all columns of all
    extracts, exact distinct counts included, whatever their sizes.
    """
    w.materialise("flights", "arrival_origins")  # several extracts are built on them
    schemas = {name: df.schema for name, df in extracts(w).items()}
    export_extracts(w, out)
    declared, values = [], []
    for name, schema in schemas.items():
        cells = []
        for f in schema.fields:
            number, text = isinstance(f.dataType, T.NumericType), isinstance(f.dataType, T.StringType)
            declared.append((name, f.name, text))
            cells.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"),
                                  (F.col(f.name).cast("double") if number else F.lit(None).cast("double")).alias("number")))
        read = sinks.read_extract(w.spark, f"{out}/{name}", schema)
        values.append(read.select(F.lit(name).alias("extract"), F.inline(F.array(*cells))))
    key = ["extract", "column_name"]
    counted = reduce(DataFrame.unionByName, values).groupBy(*key, "value").agg(F.count("*").alias("n"), F.max("number").alias("number"))
    found = counted.groupBy(*key).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty_count"), F.sum(F.length("value") * F.col("n")).alias("characters"))
    # an extract without rows still has its columns
    columns = F.broadcast(w.spark.createDataFrame(declared, "extract string, column_name string, is_text boolean"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return columns.join(found, key, "left").select(
        *key, *[zero(c).alias(c) for c in ("row_count", "null_count", "distinct_count")], "min_number", "max_number",
        *[F.when(F.col("is_text"), zero(c)).alias(c) for c in ("empty_count", "characters")])


def written_rows(w: Warehouse, summary: DataFrame) -> DataFrame:
    """Row counts of the written tables, read back from storage."""
    schemas = {name: df.schema for name, df in extracts(w).items()}
    frames = []
    for r in summary.collect():
        written = sinks.read_extract(w.spark, r["path"], schemas[r["table_name"]]) if r["kind"] == "extract" else w.spark.read.parquet(r["path"])
        frames.append(written.select(
            F.lit(r["table_name"]).alias("table_name"), F.lit(r["kind"]).alias("kind"),
            F.count(F.lit(1)).alias("rows"),
        ))
    return reduce(DataFrame.unionByName, frames)


# Equivalent SQL (DuckDB dialect): every model's failures and rows, then what its inputs allow.
_ROWS = {"clean_airports": "stg_airports", "clean_states": "stg_states", "clean_state_history": "positions", "clean_arrivals": "flights",
         "dim_home_airports": "dim", "airport_distances": "distances", "congestion_live": "congestion", "congestion_history": "congestion_hist",
         "arrivals_7d": "arrivals_7d", "arrivals_daily": "arrivals_daily", "arrival_origins": "origins"}
_COUNTS_SQL = with_ctes(*quality.MODEL_CTES, " UNION ALL ".join(f"SELECT '{m}' AS model, count(*) AS n FROM {t}" for m, t in _ROWS.items()))
_INPUTS = ", ".join(f"('{m}', '{i}')" for m, inputs in MODEL_INPUTS.items() for i in inputs)
GATED_BUILD_SQL = with_ctes(
    f"counts AS ({_COUNTS_SQL})",
    f"""failing AS (
    SELECT split_part("check", '.', 1) AS model FROM ({quality.QUALITY_REPORT_SQL}) WHERE NOT passed
    UNION ALL SELECT mart FROM ({quality.MART_CONTRACTS_SQL}) WHERE NOT passes
)""",
    "own AS (SELECT c.model, n, (SELECT count(*) FROM failing f WHERE f.model = c.model) AS failures FROM counts c)",
    f"inputs(model, input) AS (VALUES {_INPUTS})",
    # inputs are staging models or the airport dimension, which itself has one input
    """sound AS (
    SELECT model FROM own WHERE failures = 0
    AND (model <> 'dim_home_airports' OR (SELECT failures = 0 FROM own WHERE model = 'clean_airports'))
)""",
    "done AS (SELECT *, EXISTS (SELECT 1 FROM inputs i WHERE i.model = own.model AND i.input NOT IN (SELECT model FROM sound)) AS skipped FROM own)",
    """
SELECT model, CASE WHEN skipped THEN 'skipped' WHEN failures > 0 THEN 'failed' ELSE 'passed' END AS status,
       CASE WHEN NOT skipped THEN failures END AS failures, CASE WHEN NOT skipped THEN n END AS row_count,
       (SELECT count(*) = 0 FROM done WHERE skipped OR failures > 0) AS published
FROM done
""")
