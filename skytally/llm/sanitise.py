"""Personal data, and the words that would still give it away.

Removing an address is not enough where the words around it reveal that, and
what, was removed.  The corpus tells which words do: if most documents that
use a word hold personal data of one kind, the word discloses that kind,
wherever in the document it stands.  The measure is pointwise mutual information relative to the
information content of the kind, so 1 means that the word always announces it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.spans import SPAN, blanked, matches, no_spans
from skytally.operators.sizing import sized_broadcast
from skytally.session import work_path

# Possessive quantifiers: they match the same, and long runs of one class cost no retries.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"\p{L}{3,}"
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_card(value: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.split(F.reverse(_digits(value)), "")

    def add(total: Column, i: Column) -> Column:
        d = F.get(digits, i).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)

    count = F.length(_digits(value))
    return count.between(12, 19) & (F.aggregate(F.sequence(F.lit(0), count - 1), F.lit(0), add) % 10 == 0)


def personal_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers."""
    small = lambda value: F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    return F.concat(matches(text, EMAIL, "email", 0), matches(text, IP, "ip", 1, small), matches(text, CARD, "card", 2, _valid_card),
                    matches(text, PHONE, "phone", 3, lambda value: F.length(_digits(value)).between(9, 15)))


def _written(df: DataFrame, label: str) -> DataFrame:
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _has(kind: str) -> Column:
    return F.exists("base", lambda s: s["kind"] == kind)


def disclosing_words(texts: DataFrame, disclosure: float, least: int) -> DataFrame:
    """``word`` and the ``kinds`` of personal data that it discloses.

    ``texts`` has ``content`` (a digest), ``base`` (personal data) and ``rest``
    (the text without it).  Each document gives each of its words once, and
    the copies of a text share the weight of one.
    """
    copies = _written(texts.groupBy("content").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    weighted = texts.join(sized_broadcast(copies), "content", "left").withColumn("weight", 1 / F.coalesce("copies", F.lit(1)))
    # the empty word stands for the document itself, so its counts are those of all documents
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(F.lower("rest"), F.lit(TERM), F.lit(0))))
    rows = weighted.select("weight", *[_has(k).alias(k) for k in BASE_KINDS], F.explode(words).alias("word"))
    both = [F.round(F.sum(F.when(F.col(k), F.col("weight")).otherwise(0.0))).alias(k) for k in BASE_KINDS]
    counts = rows.groupBy("word").agg(F.round(F.sum("weight")).alias("uses"), *both)
    counts = _written(counts.where((F.greatest(*BASE_KINDS) >= least) | (F.col("word") == "")), "words-with-personal-data")

    total = counts.where("word = ''").first()
    shares = {k: total[k] / total["uses"] for k in BASE_KINDS if total and 0 < total[k] < total["uses"]}
    tells = [F.when((F.col(k) >= least) & (1 + F.log(F.least(F.col(k) / F.col("uses"), F.lit(1.0))) / -math.log(share) >= disclosure), F.lit(k))
             for k, share in shares.items()]
    kinds = F.array_compact(F.array(*tells)).cast("array<string>")
    return counts.where("word <> ''").select("word", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_personal_data(docs: DataFrame, disclosure: float = 0.75, least: int = 5) -> DataFrame:
    """Add ``base`` (personal data) and ``added`` (words that disclose it) to every row.

    A word discloses a kind of personal data when at least ``least`` different texts
    have both and its disclosure is ``disclosure`` or more.  It is marked in
    the documents that hold this kind, at every place.  Counts
    cover the whole table; copies of a text count once.
    Existing columns of these names are replaced, all others stay.  A null or
    empty text has no spans; repeated rows each get theirs.  Use
    ``spans.replaced`` to generalise all spans to their kinds.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.unhex(F.sha2(text.cast("binary"), 256))
    docs = docs.drop("base", "added")
    texts = docs.select(text.alias("text"), content.alias("content")).withColumn("base", personal_spans(F.col("text")))
    texts = texts.select("content", "base", blanked(F.col("text"), F.col("base")).alias("rest"))
    telling = _written(disclosing_words(texts, disclosure, least), "disclosing-words")

    terms = texts.where(F.size("base") > 0).select("content", F.array_distinct(F.col("base.kind")).alias("held"),
                                                   F.explode(matches(F.col("rest"), TERM, "term", len(BASE_KINDS))).alias("term"))
    terms = terms.withColumn("word", F.lower("term.value")).join(sized_broadcast(telling), "word").where(F.arrays_overlap("held", "kinds"))
    terms = _written(terms.groupBy("content").agg(F.collect_set("term").cast(f"array<{SPAN}>").alias("added")), "disclosing-spans")
    out = docs.withColumns({"base": personal_spans(text), "_content": content})
    out = out.join(sized_broadcast(terms.withColumnRenamed("content", "_content")), "_content", "left").drop("_content")
    return out.withColumn("added", F.coalesce("added", no_spans()))
