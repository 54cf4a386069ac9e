"""Broadcast only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound for a broadcast side.  It stays well below executor memory and
# below Spark's own 8 GB hard limit for broadcast tables.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

_WIDTH = {
    T.StringType: 48,
    T.DoubleType: 8,
    T.LongType: 8,
    T.TimestampType: 8,
    T.IntegerType: 4,
    T.DateType: 4,
    T.BooleanType: 1,
}


def estimated_row_bytes(df: DataFrame) -> int:
    """A generous per-row size from the schema (arrays count as 8 elements)."""
    total = 16
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, T.ArrayType):
            total += 8 * _WIDTH.get(type(t.elementType), 48)
        else:
            total += _WIDTH.get(type(t), 64)
    return total


# The optimizer's estimate of a plan that explodes rows (such as the grid
# cells of the radius join) can be low by the fan-out, so an estimate is
# trusted only with this much headroom.
ESTIMATE_HEADROOM = 64


def estimated_plan_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimized plan (no job is run).

    For file scans it is the on-disk size of the columns read, before
    filters, so it overstates filtered dimensions.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is small enough to broadcast.

    The free plan estimate decides when it is far below the bound; otherwise
    the rows are counted (one small job) and multiplied by a generous row
    width.
    """
    if estimated_plan_bytes(df) * ESTIMATE_HEADROOM <= max_bytes:
        return True
    return df.count() * estimated_row_bytes(df) <= max_bytes


def sized_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size is within the bound.

    Beyond the bound the frame is returned as it is, and Spark plans a
    shuffle join, with AQE splitting skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
