"""Data checks.  Each returns the violations; no rows means the check passes.

Value-level checks return ``(check, value, occurrences)``: failing values
are grouped, so a hot failing value costs one partial aggregate per map
partition, never one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.functions.text import is_icao_code

MIN_EPOCH = 946684800  # 2000-01-01 00:00 UTC
MAX_SKEW_S = 86400


def null_count(df: DataFrame, column: str) -> Column:
    """Aggregate: rows whose ``column`` is NULL."""
    return F.count_if(F.col(column).isNull())


def _failing_values(df: DataFrame, check: str, column: str, failing: Column,
                    as_text: bool = True) -> DataFrame:
    v = F.col(column).cast("string") if as_text else F.col(column)
    return (
        df.where(failing)
        .groupBy(v.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(check).alias("check"), "value", "occurrences")
    )


def duplicates(df: DataFrame, check: str, column: str) -> DataFrame:
    """Non-NULL values occurring in two or more rows, as text."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(check).alias("check"), "value", "occurrences")
    )


def outside_values(df: DataFrame, check: str, column: str, allowed: Sequence[str]) -> DataFrame:
    """Values outside an allowed set (exact comparison); NULL passes."""
    return _failing_values(df, check, column, F.col(column).isNotNull() & ~F.col(column).isin(*allowed))


def bad_icao_codes(df: DataFrame, check: str, column: str) -> DataFrame:
    """Values that are not exactly four ASCII upper-case letters or digits."""
    return _failing_values(df, check, column, ~is_icao_code(column))


def bad_epochs(df: DataFrame, check: str, column: str, as_of: int,
               min_epoch: int = MIN_EPOCH, max_skew: int = MAX_SKEW_S) -> DataFrame:
    """Epochs before ``min_epoch`` or beyond ``as_of + max_skew``; bounds and NULL pass."""
    c = F.col(column)
    return _failing_values(df, check, column, (c < min_epoch) | (c > as_of + max_skew), as_text=False)


def outside_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies outside ``[lo, hi]``; NULL passes."""
    c = F.col(column)
    return df.where((c < lo) | (c > hi))


# Contracts ---------------------------------------------------------------

Contract = Sequence[tuple[str, T.DataType, bool]]  # (column, type, required)


def contract_report(df: DataFrame, mart: str, contract: Contract) -> DataFrame:
    """One row per declared column: present, type_ok, required, null_count,
    passes.  NULLs are counted in one aggregate over the mart."""
    spark = df.sparkSession
    present_types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c, _, _ in contract if c in present_types]
    if present:
        counts_row = df.select(
            F.struct(*[null_count(df, c).alias(c) for c in present])
        ).scalar()
    rows = []
    for column, dtype, required in contract:
        is_present = column in present_types
        rows.append(
            F.struct(
                F.lit(mart).alias("mart"),
                F.lit(column).alias("column_name"),
                F.lit(is_present).alias("present"),
                F.lit(is_present and present_types[column] == dtype).alias("type_ok"),
                F.lit(required).alias("required"),
                (counts_row[column] if is_present else F.lit(0)).cast("long").alias("null_count"),
            )
        )
    report = spark.range(1).select(F.inline(F.array(*rows)))
    return report.withColumn(
        "passes",
        F.col("present") & F.col("type_ok") & ~(F.col("required") & (F.col("null_count") > 0)),
    )


class ContractViolation(RuntimeError):
    """A mart does not meet its declared contract."""


def require_columns(df: DataFrame, mart: str, contract: Contract) -> None:
    """Raise when a declared column is missing or has another type; no job is run."""
    types = {f.name: f.dataType for f in df.schema.fields}
    wrong = [column for column, dtype, _ in contract if types.get(column) != dtype]
    if wrong:
        raise ContractViolation(f"{mart}: contract fails on {', '.join(wrong)}")


def enforce_contract(df: DataFrame, mart: str, contract: Contract) -> DataFrame:
    """Raise when any declared column fails; return ``df`` unchanged otherwise."""
    failing = contract_report(df, mart, contract).where(~F.col("passes")).collect()
    if failing:
        cols = ", ".join(r["column_name"] for r in failing)
        raise ContractViolation(f"{mart}: contract fails on {cols}")
    return df
