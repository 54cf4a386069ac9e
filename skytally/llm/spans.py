"""Spans of pattern matches as Spark columns.

A span is a struct of ``start``, ``rank``, ``end``, ``kind`` and ``value``.
Positions count code points from 0, ``end`` is exclusive.  Arrays of spans sort
by start and then by the rank of their kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 50  # spans that are added one by one before their array is put aside
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def span(start: Column, end: Column, kind: str, rank: int, value: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"),
                    F.lit(kind).alias("kind"), value.alias("value")).cast(SPAN)


def _walk(items: Column, none: Column, advance: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column],
          finish: Callable[[Column, Column], Column]) -> Column:
    """Go over ``items`` with a position that starts at 0.

    Each item adds ``emit(position, item)``, an array, to the output (``none``
    is its empty value) and moves the position to ``advance(position, item)``.  ``finish`` gets
    the last position and the output.  Adding to an array copies it, so the output
    grows in blocks that are joined once at the end.
    """
    state = lambda at, out: F.struct(at.cast("int").alias("at"), out.alias("out"))

    def step(held: Column, item: Column) -> Column:
        return state(advance(held["at"], item), F.concat(held["out"], emit(held["at"], item)))

    def add_block(held: Column, block: Column) -> Column:
        return F.aggregate(block, state(held["at"], none), step, lambda done: state(done["at"], F.concat(held["out"], F.array(done["out"]))))

    def in_blocks(all_items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(F.transform(starts, lambda i: F.slice(all_items, i, BLOCK)), state(F.lit(0), F.slice(F.array(none), 1, 0)), add_block,
                           lambda done: finish(done["at"], F.flatten(done["out"])))

    return _bound(items, in_blocks)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``; those whose value fails ``keep`` are dropped.

    Spark finds matched strings but not where they stand.  Splitting the text
    by the same pattern gives the lengths between them, and so the positions.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    pieces = F.filter(pieces, lambda p: p["value"].isNotNull())  # nothing follows the last gap
    end = lambda at, p: at + p["gap"] + F.length(p["value"])
    found = _walk(pieces, no_spans(), end, lambda at, p: F.array(span(at + p["gap"], end(at, p), kind, rank, p["value"])), lambda at, out: out)
    if keep is not None:
        found = F.filter(found, lambda s: keep(s["value"]))
    return F.when(text.rlike(pattern), found).otherwise(no_spans())


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in order."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def rewritten(text: Column, spans: Column, instead: Callable[[Column, Column], Column]) -> Column:
    """The text with ``instead(position, span)`` in place of each span.

    ``position`` is the end of the spans before, which may lie beyond the start of an overlapping one.
    """
    def rewrite(wide: Column) -> Column:
        # four bytes for each code point, so a piece is found without reading what stands before it
        piece = lambda start, end: F.decode(F.substring(wide, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))), "UTF-32")
        return _walk(F.sort_array(spans), F.array().cast("array<string>"), lambda at, s: F.greatest(at, s["end"]),
                     lambda at, s: F.array(piece(at, s["start"]), instead(at, s)),
                     lambda at, out: F.concat(F.array_join(out, ""), piece(at, F.length(wide) / 4)))

    return F.when(F.size(spans) > 0, _bound(F.encode(text, "UTF-32"), rewrite)).otherwise(text)


def replaced(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    return rewritten(text, spans, lambda at, s: F.when(s["start"] < at, "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))))


def blanked(text: Column, spans: Column) -> Column:
    """The text with blanks for the characters of each span, so that all others keep their positions."""
    return rewritten(text, spans, lambda at, s: F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(at, s["start"]), F.lit(0))))
