"""Toxicity from two bigram language models.

One bigram model learns from texts labelled toxic, one from ordinary texts.
A text's evidence is the difference of its two log-likelihoods per word.  Both
models back off to their own continuation counts and from there to shared
ones, so an expression that neither class knows well says nothing.  Words of
fewer than three documents count as one common word for the same reason.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.common import map_arrow, slices
from skytally.operators.sizing import sized_broadcast
from skytally.session import work_path

_WORD = re.compile(r"[^\W\d_]+")
LEAST_DOCUMENTS = 3  # that a word of the vocabulary stands in, whatever the size of the corpus
WORDS_HELD = 100_000  # that a task counts at once, and those of one batch
PAIRS_HELD = 1_000_000  # that a task counts at once (8 MB)
SLICE = 500_000  # characters that are held as single words at once; they need some 20 times as much memory


class Vocabulary(dict):
    """Word to id; every other word is 0, the common id of rare words."""

    def __missing__(self, word: str) -> int:
        return 0


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic to ordinary) by word id, and those of telling word pairs."""

    vocabulary: Vocabulary
    words: np.ndarray
    pairs: np.ndarray  # sorted keys left * len(words) + right
    ratios: np.ndarray  # of each pair, in place of the ratio of its second word
    weights: tuple[float, float] = (0.0, 1.0)

    def word_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [_WORD.findall(t.lower()) for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(texts))
        ids = np.fromiter((i for w in words for i in map(self.vocabulary.__getitem__, w)), np.int64, int(counts.sum()))
        return ids, np.concatenate([[0], np.cumsum(counts)])

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood per word; 0 for a text without words."""
        return np.concatenate([np.empty(0), *(self._evidence(texts[a:b]) for a, b in slices(texts, SLICE))])

    def _evidence(self, texts: list[str]) -> np.ndarray:
        ids, starts = self.word_ids(texts)
        ratio = self.words[ids]
        if len(self.pairs) and len(ids):
            keys = np.roll(ids, 1) * len(self.words) + ids
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            hit = self.pairs[at] == keys
            hit[starts[:-1][np.diff(starts) > 0]] = False
            ratio[hit] = self.ratios[at[hit]]
        total = np.concatenate([[0.0], np.cumsum(ratio)])
        return (total[starts[1:]] - total[starts[:-1]]) / np.maximum(np.diff(starts), 1)

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * self.evidence(texts), -500, 500)))


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word stands."""
    counts: Counter = Counter()
    for batch in batches:
        for text in _texts(batch):
            counts.update(set(_WORD.findall(text.lower())))
        if len(counts) > WORDS_HELD:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
            counts.clear()
    yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` and how often each occurs; sorts them in place, for want of room for copies."""
    keys.sort()
    fresh = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=fresh[1:])
    first = np.flatnonzero(fresh)
    keys, n = keys[first], np.full(len(first), len(keys))
    n[:-1] = first[1:]
    n -= first
    return keys, n


def _pair_counts(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        model = ToxicityModel(vocabulary, *[np.empty(0)] * 3)
        size = len(vocabulary) + 1
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys = np.concatenate([np.empty(0, np.int64), *held])
            held.clear()
            return pa.RecordBatch.from_pydict(dict(zip(("pair", "n"), count_keys(keys))))

        for batch in batches:
            texts, toxic = _texts(batch), np.asarray(batch.column("toxic").to_pylist(), np.int64)
            for a, b in slices(texts, SLICE):
                ids, starts = model.word_ids(texts[a:b])
                kind = np.repeat(toxic[a:b], np.diff(starts))
                inner = np.ones(len(ids), bool)
                inner[starts[:-1][np.diff(starts) > 0]] = False
                held.append((np.roll(ids, 1) * size + ids)[inner] * 2 + kind[inner])
                if sum(map(len, held)) > PAIRS_HELD:
                    yield counted()
        yield counted()

    return run


def _fit_weights(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, by Newton steps with a slight pull to 0."""
    scale = max(float(x.std()), 1e-6)
    features, w = np.stack([np.ones(len(x)), x / scale], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (y - p) - 0.5 * w
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.5 * np.eye(2), slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1] / scale)


def log_ratio(n: np.ndarray, total: np.ndarray, shared: np.ndarray, backoff: np.ndarray | float = 0.0) -> np.ndarray:
    """Logarithm of toxic to ordinary probability from counts ``n`` (by class) of ``total``.

    Each class keeps its count less a discount and takes the rest from the
    ``shared`` probability, which ``backoff`` (a log ratio) tilts between the
    classes; it is the result where neither keeps a count.  The discount grows with the count that the other
    class leads one to expect.  A fixed one would leave each rare expression a count
    that one class happens to have and the other lacks; over a long text, that
    noise outweighs the few expressions that tell the classes apart.
    """
    expected = total * ((n + 1) / np.maximum(total, 1))[::-1]
    kept = np.maximum(n - (2 * expected + 3 * np.sqrt(expected) + 3), 0) / np.maximum(total, 1)
    return np.log(kept[1] + shared * np.exp(backoff)) - np.log(kept[0] + shared)


def _language_models(counting: DataFrame) -> ToxicityModel | None:
    spark = counting.sparkSession
    words = map_arrow(counting.select("text"), _document_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    path = work_path(spark, "toxicity-words")
    words.write.parquet(path)
    words = spark.read.parquet(path)
    common = words.where(F.col("n") >= LEAST_DOCUMENTS).select("word")
    vocabulary = Vocabulary((r.word, k) for k, r in enumerate(common.orderBy("word").toLocalIterator(), 1))
    size = len(vocabulary) + 1

    pairs = map_arrow(counting.select("text", "toxic"), _pair_counts(spark.sparkContext.broadcast(vocabulary)), "pair long, n long")
    path = work_path(spark, "toxicity-pairs")
    pairs.groupBy("pair").agg(F.sum("n").alias("n")).write.parquet(path)
    pairs = spark.read.parquet(path).select(
        (F.col("pair") % 2).cast("int").alias("toxic"), F.floor(F.col("pair") / (2 * size)).alias("left"),
        (F.floor(F.col("pair") / 2) % size).alias("right"), F.floor(F.col("pair") / 2).alias("pair"), "n")

    after, ends = np.zeros((2, size)), np.zeros((2, size))
    for r in pairs.groupBy("toxic", "left").agg(F.sum("n").alias("n")).toLocalIterator():
        after[r.toxic, r.left] = r.n
    for r in pairs.groupBy("toxic", "right").agg(F.count("*").alias("types")).toLocalIterator():
        ends[r.toxic, r.right] = r.types
    own = ends.sum(1, keepdims=True)
    if not own.all():
        return None

    # continuation counts: in how many different contexts a word stands, so copied texts count once
    words = log_ratio(ends, own, (ends.sum(0) + 0.5) / (ends.sum() + 0.5 * size))
    words[0] = 0.0

    # pairs that no class keeps a count of after its discount are scored by their second word
    by_class = lambda name: [F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(f"{name}{c}") for c in (0, 1)]
    counted = pairs.groupBy("pair", "left").agg(*by_class("n")).join(sized_broadcast(pairs.groupBy("left").agg(*by_class("after"))), "left")
    expected = [F.col(f"after{c}") * (F.col(f"n{1 - c}") + 1) / F.greatest(F.col(f"after{1 - c}"), F.lit(1)) for c in (0, 1)]
    over = [F.col(f"n{c}") > 2 * e + 3 * F.sqrt(e) + 3 for c, e in enumerate(expected)]
    rows = counted.where(over[0] | over[1]).select("pair", "n0", "n1").toArrow()
    keys = rows.column("pair").to_numpy().astype(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    n = np.stack([rows.column(f"n{c}").to_numpy()[order] for c in (0, 1)]).astype(float)
    context = after[:, keys // size]
    ratios = log_ratio(n, context, n.sum(0) / context.sum(0), words[keys % size])
    return ToxicityModel(vocabulary, words, keys, ratios)


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = 50_000) -> ToxicityModel | None:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    Three quarters of them feed the counts of the language models.  The rest
    place the scores: a logistic curve over the evidence is fitted to at most
    ``fit_rows`` of these.  The vocabulary and the telling word pairs grow with
    the corpus, and so does the driver's memory.  Labels of a repeated ``doc_id``
    agree on toxic if any says so; rows with a null id or label teach nothing.
    Returns None if either class has no words to learn from.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = docs.select("doc_id", "text").join(sized_broadcast(labels), "doc_id")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    # each text counts once, or the copies of one would fill a class with its word pairs
    path = work_path(docs.sparkSession, "toxicity-texts")
    distinct = labelled.where(fold != 0).select("text", "toxic", F.sha2(F.col("text").cast("binary"), 256).alias("content"))
    distinct.dropDuplicates(["content", "toxic"]).select("text", "toxic").write.parquet(path)
    model = _language_models(docs.sparkSession.read.parquet(path))
    if model is None:
        return None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.evidence(_texts(batch))), batch.column("toxic")], ["x", "toxic"])

    # a bounded sample: labelled rows in the order of a hash of their id
    ids = labels.where(fold == 0).orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id").limit(fit_rows)
    rows = map_arrow(docs.select("doc_id", "text").join(sized_broadcast(ids), "doc_id").select("text", "toxic"),
                     evidence, "x double, toxic int").toArrow()
    y = rows.column("toxic").to_numpy().astype(float)
    if 0 < y.sum() < len(y):
        model.weights = _fit_weights(rows.column("x").to_numpy(), y)
    return model


def score_documents(docs: DataFrame, model: ToxicityModel | None, column: str = "score") -> DataFrame:
    """Add the probability that each text is toxic to its row.

    All columns stay; one that already has the name ``column`` is replaced.
    Null and empty texts get the score of no evidence.  Without a model every
    score is 0.
    """
    docs = docs.drop(column)
    if model is None:
        return docs.withColumn(column, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(_texts(batch)))], [*batch.schema.names, column])

    return map_arrow(docs, run, docs.select("*", F.lit(0.0).alias(column)).schema)
