"""Prepare a document table for language-model training.

The stages run in order.  Each one reads what the stage before it wrote, so a
lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import byte_bpe, decontaminate, near_duplicates, secret_scan, toxicity
from skytally.llm.jobs import tokenizer_file
from skytally.llm.spans import replaced
from skytally.operators.sizing import sized_broadcast
from skytally.session import work_path
from skytally.sources.tables import table_path

TOXIC = 0.5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ``doc_id`` of ``rejected``; rows without an id stay."""
    return docs.join(sized_broadcast(rejected.select("doc_id").where("doc_id IS NOT NULL").distinct()), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Learn toxicity from the labelled documents and drop those that are likelier toxic than not."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(root, "labels")))
    return toxicity.score_documents(docs, model, "_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    groups = near_duplicates.group_documents(docs)
    kept = _without(docs, groups.where(~F.col("kept")))
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").limit(1).count()
    if not repeated:
        return kept
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id IS NULL"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which at least 5 % of the words stand in benchmark passages."""
    found = decontaminate.find_contamination(docs, spark.read.parquet(table_path(root, "benchmark")))
    return _without(docs, found.where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by their kind in brackets; the documents stay."""
    found = secret_scan.find_secrets(docs.select(F.struct("*").alias("row"), "text"))
    text = F.when(F.col("text").isNotNull(), replaced(F.col("text"), F.concat("base", "added")))
    changed = found.select("row.*", text.alias("_text"))
    columns = [F.col("_text").alias("text") if c == "text" else F.length("_text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
               else F.col(c) for c in docs.columns]
    return changed.select(*columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the text decoded from them."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; returns what the last one wrote."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
