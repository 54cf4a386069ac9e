"""Token counts with a digest cache.

A tokenizer is slow, and corpora repeat themselves within and between runs.
The cache is a Parquet table of (content digest, tokenizer digest, count).
Texts are joined to it by digest; only distinct texts that it lacks are
encoded, and their counts are appended for the next run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.common import file_digest, independent_pieces, map_arrow, slices, worker_encoder
from skytally.session import path_exists

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"
_KEPT_PIECES = 700_000


class PieceCounter:
    """Counts tokens by adding up the counts of pieces that tokens never cross.

    The counts of pieces stay for later batches of the worker.  They start
    again beyond a fixed number of pieces, and long pieces are not kept.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.counts: dict[str, int] = {"": 0}

    def count(self, texts: list[str]) -> list[int]:
        if len(self.counts) > _KEPT_PIECES:
            self.counts = {"": 0}
        cut = [independent_pieces(t) for t in texts]
        new = list(set().union(*cut).difference(self.counts))
        got = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.counts.update(zip(new, map(len, got)))
        total = [sum(map(self.counts.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > 64:
                del self.counts[piece]
        return total


def _count_misses(model, version: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_encoder(("counts", version), lambda: PieceCounter(model.value))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = [n for a, b in slices(texts) for n in counter.count(texts[a:b])]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return run


def _cached(df: DataFrame, cache: str, version: str) -> DataFrame:
    spark = df.sparkSession
    if not path_exists(spark, cache):
        return spark.createDataFrame([], "content binary, n_tokens long")
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    # two runs that append at once may store a text twice
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = 1024) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to ``doc_id`` of every row.

    ``tokenizer_file`` is a byte-level BPE model of the *tokenizers* library;
    special strings inside a text count as that library's default has it, and
    nothing is added around a text.  ``cache`` is a folder that all executors
    reach; it is created when missing and only ever appended to.

    A null text counts as empty: 0 bytes, 0 tokens.  Repeated rows each keep
    their row.  The content is compared as it is, since any normalisation of
    letters or blanks would change the count of a byte-level tokenizer.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        model = f.read()
    version = file_digest(model)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"))

    # the distinct texts are found before the exchange as well as after it, so copies don't pile up
    distinct = keyed.groupBy("content").agg(F.first("text").alias("text"))
    misses = distinct.join(_cached(docs, cache, version), "content", "left_anti")
    shared = spark.sparkContext.broadcast(model.decode("utf-8"))
    found = map_arrow(misses, _count_misses(shared, version), "content binary, n_tokens long", encodes=True)
    found.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    sizes = keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    counted = sizes.join(_cached(docs, cache, version), "content")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
