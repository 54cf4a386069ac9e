"""Secrets in text: known forms, and strings that look random.

Known forms are matched by pattern.  Beyond them, every long unbroken string
is read with a sliding window whose Shannon entropy is kept up to date from
the counts of the character that enters and the one that leaves.  Hexadecimal
strings have fewer symbols than mixed ones, so each class has its own limit.
Random parts that are plainly words, numbers or placeholders are allowed; a
word set apart from them by a separator, as in a path, does not excuse them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.spans import blanked, matches, no_spans, span

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
PLAIN = r"(?i)^([a-z_/=+-]+|[0-9_/=+-]+)$"
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|x{6}|0123456789|abcdefgh"
SEPARATE_WORD = r"(?<![A-Za-z0-9+])[A-Za-z]++(?![0-9+])"
BASE_KINDS = ("assign", "access", "hex")
WINDOW = 20
HEX_BITS = 3.0
MIXED_BITS = 3.8


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def _random_part(found: Column) -> Column:
    """``found`` from the first window over the limit to the end of the last, or null."""
    symbols = F.split(found["value"], "")
    limit = F.when(found["value"].rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS)
    first = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("begin"), F.lit(-1).alias("end"))

    def step(state: Column, i: Column) -> Column:
        # the window held symbols i - WINDOW .. i - 1; symbol i enters and the first of them leaves
        held = F.slice(symbols, F.greatest(i - WINDOW + 1, F.lit(1)), F.least(i, F.lit(WINDOW)))
        leaves, enters = F.get(symbols, i - WINDOW), F.get(symbols, i)
        leaving = F.when(i >= WINDOW, F.size(F.filter(held, lambda c: c == leaves))).otherwise(0)
        entering = F.size(F.filter(held, lambda c: c == enters)) - F.when((i >= WINDOW) & (leaves == enters), 1).otherwise(0)
        total = state["sum"] - _weight(leaving) + _weight(leaving - 1) + _weight(entering + 1) - _weight(entering)
        bits = F.log2(F.lit(float(WINDOW))) - total / WINDOW
        over = (i >= WINDOW - 1) & (bits >= limit)
        return F.struct(total.alias("sum"),
                        F.when(over & (state["begin"] < 0), i - WINDOW + 1).otherwise(state["begin"]).alias("begin"),
                        F.when(over, i + 1).otherwise(state["end"]).alias("end"))

    return F.aggregate(F.sequence(F.lit(0), F.length(found["value"]) - 1), first, step, lambda s: F.when(s["end"] > 0, span(
        found["start"] + s["begin"], found["start"] + s["end"], "entropy", len(BASE_KINDS),
        F.substring(found["value"], s["begin"] + 1, s["end"] - s["begin"]))))


def _allowed(value: Column) -> Column:
    """Whether a random part is words, numbers or a placeholder after all."""
    rest = F.regexp_replace(value, SEPARATE_WORD, "")
    return value.rlike(PLAIN) | rest.rlike(PLACEHOLDER) | (value.rlike(PLACEHOLDER) & rest.rlike("^[0-9_/=+-]*$"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``base`` (known forms) and ``added`` (random strings elsewhere) to every row.

    Both are arrays of spans (see ``spans``).  Existing columns of these names
    are replaced, all others stay.  A null or empty text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_enough = lambda value: F.length(F.regexp_extract(value, ASSIGN, 2)) >= 8
    base = F.concat(matches(text, ASSIGN, "assign", 0, long_enough), matches(text, ACCESS, "access", 1), matches(text, HEX, "hex", 2))
    found = docs.withColumn("base", base)
    # only what no known form covers, so that two secrets joined by a separator are both found
    candidates = matches(F.col("_rest"), CANDIDATE, "entropy", len(BASE_KINDS), lambda value: ~value.rlike(PLAIN))
    found = found.withColumn("_rest", blanked(text, F.col("base"))).withColumn("added", candidates).drop("_rest")
    random = F.filter(F.transform("added", _random_part), lambda s: s.isNotNull() & ~_allowed(s["value"]))
    return found.withColumn("added", F.when(F.size("added") > 0, random).otherwise(no_spans()))
