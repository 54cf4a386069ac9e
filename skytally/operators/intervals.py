"""Joining moments to the intervals that hold them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_S = 86400


def _seconds(df: DataFrame, column: str) -> Column:
    """A timestamp or an epoch as whole seconds."""
    return F.unix_seconds(column) if df.schema[column].dataType.typeName().startswith("timestamp") else F.col(column)


def join_intervals(points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, begin: str, end: str,
                   slot_s: int = DAY_S) -> DataFrame:
    """Every pair of a point and an interval with equal ``keys`` and ``begin <= at <= end``.

    Time is cut into slots.  A point lies in one and an interval reaches over a
    few, so an equality join on keys and slot finds the candidates, and the exact
    bounds decide.  The slots also split a key that holds many points, which
    would otherwise fill one task.

    Choose slots near the usual length of an interval: one row is made for each
    slot that an interval touches.  Rows with a null key or time match nothing,
    nor do intervals that end before they begin.  Both sides keep all columns; apart from the
    keys their names must differ.
    """
    slot = lambda c: F.floor(c / slot_s)
    reach = F.sequence(slot(_seconds(intervals, begin)), slot(_seconds(intervals, end)))
    spread = intervals.where(F.col(begin) <= F.col(end)).withColumn("_slot", F.explode(reach))
    found = points.withColumn("_slot", slot(_seconds(points, at))).join(spread, [*keys, "_slot"])
    return found.where((F.col(at) >= F.col(begin)) & (F.col(at) <= F.col(end))).drop("_slot")
