"""Phrases whose words stand together more often than chance would have it.

Counts of all phrases of up to five words would outgrow the corpus.  But a phrase
is no more frequent than its parts, so texts are read once for single words, once for
pairs of frequent words, and once for longer phrases of frequent pairs; rarer ones
never leave their task.  What is frequent reaches the tasks as a bitmap of fixed size.
Its collisions let a few rare phrases through, which their exact counts then drop.

The counts lie in two orders.  Sorted by their first words, each phrase follows
its own beginnings, so one pass over the stream hands it their counts, and the
next row shows whether it always goes on in the same way.  Sorted by
their last words, the stream does the same for its endings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.common import map_arrow, slices
from skytally.session import work_path

LONGEST = 5
BITS = 27  # the bitmap of frequent phrases has 2 ** BITS bits (16 MB)
_HELD = 4_000_000  # words of a task that are counted at once
# lower case for A-Z, a blank for the tab, and a line feed wherever a piece ends
_FOLD = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_SKIP, _BREAK = 0, 1
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number with well-spread bits


def _digest(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Digest of a phrase and one more word."""
    x = (left ^ (left >> np.uint64(29))) * _MIX + right
    return (x ^ (x >> np.uint64(32))) * _MIX


class _Words(dict):
    """Word to number, in order of appearance; 0 is nothing and 1 the end of a piece."""

    def __init__(self):
        super().__init__({b"": _SKIP, b"\n": _BREAK})

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


class PhraseCounter:
    """Counts the phrases of some lengths in texts of one language.

    ``frequent`` tells which phrases of ``inner`` words are frequent enough; a longer
    phrase counts only if all those inside it are.
    """

    def __init__(self, language: str, lengths: tuple[int, ...], inner: int, frequent: np.ndarray | None):
        self.seed = np.uint64(_digest(language.encode("utf-8")))
        self.lengths, self.inner, self.frequent = lengths, inner, frequent
        self._clear()

    def _clear(self) -> None:
        self.words, self.runs, self.held = _Words(), [], 0

    def add(self, texts: list[str]) -> None:
        content = "\n".join(texts).encode("utf-8").translate(_FOLD).replace(b"\n", b" \n ")
        ids = np.fromiter(map(self.words.__getitem__, content.split(b" ")), np.int32)
        ids = np.append(ids[ids != _SKIP], _BREAK)
        self.runs.append(ids)
        self.held += len(ids)

    def _passing(self, ids: np.ndarray, names: list[bytes]) -> np.ndarray:
        """Where a phrase of ``inner`` words begins that may be frequent."""
        digests = np.fromiter(map(_digest, names), np.uint64, len(names))[ids]
        at = np.full(len(ids), self.seed)
        for k in range(self.inner):
            at = _joined(at, np.roll(digests, -k))
        at >>= np.uint64(64 - BITS)
        return (self.frequent[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def take(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """The phrases counted so far, and how often each occurs; then starts anew."""
        if not self.held:
            return
        ids, names = np.concatenate(self.runs), list(self.words)
        table = pa.array(names, pa.binary()).cast(pa.string())
        self._clear()
        whole = ids != _BREAK
        passing = self._passing(ids, names) if self.frequent is not None else whole
        for length in self.lengths:
            begins = whole[: len(ids) - length + 1].copy()
            for k in range(1, length):
                begins &= whole[k : len(ids) - length + 1 + k]
            for k in range(length - self.inner + 1 if self.frequent is not None else 0):
                begins &= passing[k : len(ids) - length + 1 + k]
            at = np.flatnonzero(begins)
            key = ids[at].astype(np.int64)
            for k in range(1, length):
                if k > 1:  # number the phrases so far, or their keys would outgrow 64 bits
                    key = np.unique(key, return_inverse=True)[1]
                key = key * len(names) + ids[at + k]
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            for a in range(0, len(first), 200_000):
                begin = at[first[a : a + 200_000]]
                parts = [table.take(pa.array(ids[begin + k])) for k in range(length)]
                yield (pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]), n[a : a + 200_000]


def _count(docs: DataFrame, lengths: tuple[int, ...], inner: int = 0, frequent=None) -> DataFrame:
    """``lang``, ``phrase`` and ``f``, its occurrences in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counter in counters.items():
                for phrases, n in counter.take():
                    langs = pa.DictionaryArray.from_arrays(np.zeros(len(n), np.int32), [lang]).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for a, b in slices(texts):
                by_lang: dict[str, list[str]] = {}
                for lang, text in zip(langs[a:b], texts[a:b]):
                    by_lang.setdefault(lang, []).append(text)
                for lang, some in by_lang.items():
                    if lang not in counters:
                        counters[lang] = PhraseCounter(lang, lengths, inner, frequent and frequent.value)
                    counters[lang].add(some)
                if sum(c.held for c in counters.values()) > _HELD:
                    yield from rows()
        yield from rows()

    return map_arrow(docs, run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))


def _bitmap(phrases: DataFrame):
    """A bit for the digest of each phrase, sent to all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
                x = np.array([_digest(lang.encode("utf-8"))], np.uint64)
                for word in phrase.encode("utf-8").split(b" "):
                    x = _joined(x, np.array([_digest(word)], np.uint64))
                digests.append(int(x[0]) >> (64 - BITS))
            at = np.array(digests, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 5), pa.array(1 << (at & 31))], ["at", "bit"])

    # one row for 32 bits, so their number is bounded, however many phrases there are
    found = map_arrow(phrases.select("lang", "phrase"), run, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(2 ** (BITS - 5), "<u4")
    bitmap[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def phrase_counts(docs: DataFrame, least: int = 100) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of every phrase of up to five words that occurs ``least`` times, and ``n``, its language's words."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def written(counts: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, f"phrases-{name}")
        counts.write.parquet(path)
        return spark.read.parquet(path)

    words = written(_count(texts, (1,)), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.where(F.col("f") >= least)
    pairs = written(_count(texts, (2,), 1, _bitmap(words)).where(F.col("f") >= least), "pairs")
    longer = written(_count(texts, tuple(range(3, LONGEST + 1)), 2, _bitmap(pairs)).where(F.col("f") >= least), "longer")
    return words.unionByName(pairs).unionByName(longer).join(F.broadcast(totals), "lang")


def _stream(counts: DataFrame, words: Column, name: str) -> DataFrame:
    """Pass over the phrases in the order of ``words``.

    Adds ``{name}1`` to ``{name}4``, the counts of each phrase's first words in
    that order, and ``{name}_on``, whether a longer phrase holds all of its occurrences.
    """
    counts = counts.withColumn("_order", words)
    order = Window.partitionBy("lang", F.col("_order")[0]).orderBy("_order")
    # a phrase's beginnings are the last rows of fewer words above it; if one phrase takes all that follow it, it comes next
    beginnings = [F.last(F.when(F.size("_order") == k, F.col("f")), True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{name}{k}")
                  for k in range(1, LONGEST)]
    goes_on = (F.lead(F.size("_order")).over(order) > F.size("_order")) & (F.lead("f").over(order) >= F.col("f"))
    return counts.select("*", *beginnings, F.coalesce(goes_on, F.lit(False)).alias(f"{name}_on")).drop("_order")


def find_collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Texts (``lang``, ``text``) are lower-cased (A-Z), cut at punctuation and line ends, and
    split at blanks and tabs.  A phrase has two to five words and occurs ``least`` times or more.
    Cut in two, it has the score ``1000 * a * n / (l * r)``, rounded down, from its count ``a``, those of its parts
    and the number of words ``n``; its lowest-scoring cut counts.  Phrases that only ever occur inside
    one longer phrase are left out.  Ties go to the more frequent, then to the first by bytes.

    Null texts are empty, and a null language is ``und``.  Repeated rows count each time.  Without
    frequent phrases the result is empty.
    """
    words = F.split("phrase", " ")
    counts = _stream(_stream(phrase_counts(docs, least), words, "l"), F.reverse(words), "r")
    exact = lambda c: c.cast("decimal(16,0)")
    size = F.size(words)

    def cut(k: int) -> Column:
        left, right = F.col(f"l{k}"), F.element_at(F.array(*[f"r{j}" for j in range(1, LONGEST)]), F.greatest(size - k, F.lit(1)))
        return F.when(size > k, F.struct((exact(F.col("f")) * exact(F.col("n")) * F.lit(1000).cast("decimal(4,0)")).alias("over"),
                                         (exact(left) * exact(right)).alias("under"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))

    cuts = counts.where((size > 1) & ~F.col("l_on") & ~F.col("r_on")).select(
        "lang", "phrase", F.col("f").alias("a"), "n", F.filter(F.array(*[cut(k) for k in range(1, LONGEST)]), F.isnotnull).alias("cuts"))
    # whole-number division of decimals is exact
    scored = F.transform("cuts", lambda c: F.struct(F.call_function("div", c["over"], c["under"]).alias("score"), c["k"].alias("k"), c["l"].alias("l"), c["r"].alias("r")))
    best = cuts.select("lang", "phrase", "a", "n", F.array_min(scored).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
