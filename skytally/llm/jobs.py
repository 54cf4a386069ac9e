"""The corpus operators applied to a folder of tables, with their usual settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import (byte_bpe, collocations, decontaminate, near_duplicates, repeats, sanitise, secret_scan, token_counts, toxicity,
                          trie_bpe, wavelet)
from skytally.llm.common import read_documents
from skytally.llm.spans import count_of, listed
from skytally.session import work_path
from skytally.sources.tables import table_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, to size training runs and find texts over the context length.

    Each call starts a cache of its own below the shared working folder; pass
    a lasting folder to ``token_counts.count_tokens`` to carry it on.
    """
    return token_counts.count_tokens(read_documents(spark, root), tokenizer_file("byte_bpe_50k.json"), work_path(spark, "token-cache"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.encode_documents(read_documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=False)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and list where each document lies in them."""
    path = work_path(spark, "token-shards")
    wavelet.write_shards(read_documents(spark, root), tokenizer_file("word_bpe_49k.json"), path)
    return wavelet.read_shards(spark.read.parquet(path))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic, learnt from three quarters of the labelled ones.

    The other quarter (by a checksum of ``doc_id``) is held out to measure the scores.
    """
    docs = read_documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit(docs, spark.read.parquet(table_path(root, "labels")).where(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-identical documents by pairs of neighbouring words, and the one to keep of each."""
    return near_duplicates.group_documents(read_documents(spark, root), width=2)


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return found.select("doc_id", *[count_of(F.col("base"), k).alias(f"n_{k}") for k in kinds],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return _span_report(secret_scan.find_secrets(read_documents(spark, root)), secret_scan.BASE_KINDS)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, and words that disclose it."""
    return _span_report(sanitise.find_personal_data(read_documents(spark, root)), sanitise.BASE_KINDS)


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontaminate.find_contamination(read_documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of earlier ones, and a digest of the rest."""
    return repeats.remove_repeats(read_documents(spark, root), with_text=False)


def find_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most, as candidates for terms."""
    return collocations.find_collocations(spark.read.parquet(table_path(root, "documents")))


def encode_by_trie(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, special tokens included."""
    return trie_bpe.encode_documents(read_documents(spark, root), tokenizer_file("byte_bpe_50k.json"), with_ids=False)
