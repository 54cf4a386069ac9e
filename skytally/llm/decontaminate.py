"""Benchmark passages in training text, found by winnowing.

Of the hashes of all five-word runs, the smallest in every window of nine is
kept.  A shared passage of thirteen words fills such a window in both texts, so
both keep the same hash: no shared passage can be missed.  Documents that share
a hash with the benchmark are then compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.sizing import sized_broadcast
from skytally.session import work_path

PASSAGE = 13
RUN = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"


def words_of(text: Column) -> Column:
    """Runs of letters and digits, with A-Z in lower case and other letters as they are."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(text.rlike(_OTHER_CAPITALS), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def winnow(words: Column) -> Column:
    """The distinct smallest hashes of all windows; empty for fewer than ``PASSAGE`` words."""
    width = PASSAGE - RUN + 1
    runs = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (RUN - 1), F.lit(0))),
                       lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, RUN)]))
    least = lambda hashes: F.array_distinct(F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0))),
                                                        lambda h, i: F.array_min(F.slice(hashes, i + 1, F.lit(width)))))
    return F.get(F.transform(F.array(runs), least), F.lit(0))


def _passages(rows: DataFrame, lengths: list[int], *keys: str) -> DataFrame:
    """Every run of each length with its position; ``rows`` has ``words``."""
    def of(n: int) -> Column:
        at = F.sequence(F.lit(1), F.size("words") - (n - 1))
        return F.when(F.size("words") >= n, F.transform(at, lambda i: F.struct(
            (i - 1).alias("at"), F.lit(n).alias("n"), F.array_join(F.slice("words", i, n), " ").alias("passage"))))

    runs = [of(n) for n in lengths]
    runs = [F.coalesce(r, F.array().cast("array<struct<at:int,n:int,passage:string>>")) for r in runs]
    return rows.select(*keys, F.explode(F.concat(*runs)).alias("p")).select(*keys, "p.*")


def find_contamination(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """Per row of ``docs``: its words, how many of them stand in benchmark passages, and of which items.

    A passage is ``PASSAGE`` words of an item in a row, or all words of a
    shorter item.  Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``
    (sorted as strings) and ``contaminated``: at least ``percent`` of the words
    are hit.  Null and empty texts have no words and match nothing.  Repeated
    rows each keep their row.  Items without an id are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0)
    lengths = [r.n for r in items.select(F.least(F.size("words"), F.lit(PASSAGE)).alias("n")).distinct().collect()]  # 13 at most
    passages = [_passages(items.where(F.size("words") == n if n < PASSAGE else F.size("words") >= n), [n], "item_id") for n in lengths]

    text = F.coalesce(F.col("text"), F.lit(""))
    path = work_path(spark, "winnowed")
    read = docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("content"), F.transform(F.array(words_of(text)), lambda w: F.struct(
        F.size(w).alias("n_words"), winnow(w).alias("kept"),
        F.array_distinct(F.filter(w, lambda x: F.lit(bool(lengths) and min(lengths) < PASSAGE))).alias("each")))[0].alias("r"))
    read.select("doc_id", "content", "r.*").write.parquet(path)
    read = spark.read.parquet(path)
    if not lengths:
        hits = spark.createDataFrame([], "content string, n_hit long, item_ids array<string>")
    else:
        shared = read.select("content", F.explode("kept").alias("h")).join(
            sized_broadcast(items.select(F.explode(winnow(F.col("words"))).alias("h")).distinct()), "h", "left_semi").select("content")
        # an item shorter than a passage keeps no hash; its longest word leads to it
        longest = F.element_at(F.array_sort(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("w")))), -1)["w"]
        short = items.where(F.size("words") < PASSAGE).select(longest.alias("w")).distinct()
        some = read.select("content", F.explode("each").alias("w")).join(sized_broadcast(short), "w", "left_semi").select("content")
        found = shared.union(some).distinct()
        texts = docs.select(F.sha2(text.cast("binary"), 256).alias("content"), text.alias("text")).join(sized_broadcast(found), "content", "left_semi")
        all_passages = passages[0]
        for more in passages[1:]:
            all_passages = all_passages.unionByName(more)
        lookup = sized_broadcast(all_passages.select("item_id", "n", "passage").distinct())
        hits = _passages(texts.select("content", words_of(F.col("text")).alias("words")), lengths, "content").join(lookup, ["n", "passage"])
        path = work_path(spark, "benchmark-hits")
        hits.select("content", "at", (F.col("at") + F.col("n")).alias("end"), "item_id").distinct().write.parquet(path)
        hits = spark.read.parquet(path)
        # words that a passage adds to those before it
        before = F.coalesce(F.max("end").over(Window.partitionBy("content").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        spans = hits.groupBy("content", "at").agg(F.max("end").alias("end"))
        covered = spans.select("content", F.greatest(F.col("end") - F.greatest("at", before), F.lit(0)).alias("n"))
        covered = covered.groupBy("content").agg(F.sum("n").alias("n_hit"))
        hits = covered.join(hits.groupBy("content").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")), "content")
    out = read.select("doc_id", "content", F.col("n_words").cast("long").alias("n_words")).join(sized_broadcast(hits), "content", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                      ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"))
