"""Document fingerprints: bottom-k sketches of word shingles, as Spark columns.

A sketch is the sorted array of the ``size`` smallest distinct shingle hashes.
Sketches of parts merge into the sketch of the whole, and two of them estimate
how alike their texts are, how much of one the other holds, and how many
distinct shingles a text has.  Up to ``size`` shingles all of this is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128
WORDS = 5


def sketch(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The sketch of a text; empty for null, empty and blank texts.

    A text with fewer words than a shingle takes has one shingle of all its words.
    """
    parts = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")

    def hashed(all_words: Column) -> Column:
        shingles = F.transform(F.slice(all_words, F.lit(1), F.greatest(F.size(all_words) - (words - 1), F.lit(1))),
                               lambda word, i: F.xxhash64(word, *[F.get(all_words, i + k) for k in range(1, words)]))
        return F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)

    # the words are an element of an array so that they are cut once, not for each use
    return F.get(F.transform(F.array(parts), hashed), F.lit(0))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Shared shingles as a share of all, 0 to 1; two texts without shingles are alike."""
    both = merged(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.greatest(F.size(both), F.lit(1)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Number of distinct shingles, estimated from the largest hash kept."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Share of the first text's shingles that the second one has; 1 if the first has none."""
    alike = resemblance(a, b, size)
    shared = alike * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """The sketch as hexadecimal numbers, comma-joined."""
    return F.array_join(F.transform(a, lambda h: F.hex(h)), ",")
