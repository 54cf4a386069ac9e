"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.session import send_package
from skytally.sources.tables import table_path

_DOUBLE_SPACE = re.compile(r"\s\s")
_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
BATCH = 4_000_000  # bytes of rows that go to a worker or come from it at once
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents below ``root``; a null text is empty."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


_encoders: dict = {}


def worker_encoder(key: tuple, make: Callable):
    """The encoder named ``key`` of this worker, which keeps it for later tasks.

    Encoders hold large tables, so a worker has one at most: another one takes
    its place, and tasks that don't encode let go of it (see ``map_arrow``).
    """
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = make()
    return _encoders[key]


def in_parts(batch: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
    """The rows of ``batch`` in batches of about ``BATCH`` bytes, for the JVM holds each one whole."""
    rows = max(1, batch.num_rows * BATCH // max(batch.nbytes, 1))
    for k in range(0, batch.num_rows, rows):
        yield batch.slice(k, rows)


def _in_worker(function: Callable, encodes: bool) -> Callable:
    def run(batches: Iterable) -> Iterable:
        if not encodes:
            _encoders.clear()
        for batch in function(batches):
            yield from in_parts(batch)
            del batch  # or it would stay while the next one is made

    return run


def map_arrow(df: DataFrame, function: Callable, schema: str | StructType, encodes: bool = False) -> DataFrame:
    """``df.mapInArrow`` for a function of this package, which the workers get along with it.

    Executors then need no installation of the package: a zip file of it goes
    to them once for each Spark application.  A function that ``encodes`` finds
    the worker's encoder as the task before left it; for all others its memory is freed.
    Batches are limited in bytes both ways, as 10,000 long texts would take much
    memory; a limit that the session already has stays.
    """
    send_package(df.sparkSession)
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH)
    return df.mapInArrow(_in_worker(function, encodes), schema)


def file_digest(content: bytes) -> str:
    """Names a version of a tokenizer by its content."""
    return hashlib.sha256(content).hexdigest()


def independent_pieces(text: str) -> list[str]:
    """Cut a text where no byte-level BPE token can cross.

    The split pattern of these tokenizers never joins a visible character to
    a following blank, so a cut before `` x`` after a visible character leaves
    the tokens as they are.  Most texts hold no double white space; there a
    line feed can stand alone too, and plain string splitting does the work.
    """
    if "\0" in text or _DOUBLE_SPACE.search(text):
        return _BOUNDARY.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class PieceTable:
    """Token ids of text pieces seen so far, kept in flat arrays.

    ``encode`` turns a list of distinct new pieces into their id lists.  The
    table lives as long as its Python worker, so a piece is encoded once for
    many batches; it starts again when it holds more than ``limit`` bytes of
    keys, which bounds its memory and never changes a result.
    """

    def __init__(self, encode: Callable[[list], Iterable], limit: int = 48_000_000):
        self.encode = encode
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.index: dict = {}
        self.size = 0
        self.used = 0
        self.flat = np.empty(1 << 16, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, new: list) -> None:
        got = self.encode(new)
        lengths = np.fromiter(map(len, got), np.int64, len(new))
        ids = np.concatenate([np.asarray(x, np.uint32) for x in got]) if len(got) < 64 else \
            np.fromiter((i for x in got for i in x), np.uint32, int(lengths.sum()))
        if self.used + len(ids) > len(self.flat):
            grown = np.empty(2 * (self.used + len(ids)), np.uint32)
            grown[: self.used] = self.flat[: self.used]
            self.flat = grown
        self.flat[self.used : self.used + len(ids)] = ids
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths)])
        self.used += len(ids)
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.size += sum(map(len, new)) + 40 * len(new)

    def ids_of_each(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces in one array, and where each piece starts in it."""
        if self.size > self.limit:
            self._clear()
        new = [p for p in pieces if p not in self.index]
        if new:
            self._learn(new)
        at = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        return gather(self.flat, self.starts, at, np.ones(len(pieces), np.int64))

    def ids_of(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (lists of pieces) in one array, and where each text starts in it."""
        if self.size > self.limit:
            self._clear()
        new = set().union(*texts).difference(self.index) if texts else set()
        if new:
            self._learn(list(new))
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.empty(int(counts.sum()), np.int64)
        done = 0
        for pieces in texts:
            at[done : done + len(pieces)] = list(map(self.index.__getitem__, pieces))
            done += len(pieces)
        return gather(self.flat, self.starts, at, counts)


def gather(flat: np.ndarray, starts: np.ndarray, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices ``at`` of ``flat``; also where each group of ``counts`` slices starts."""
    first, lengths = starts[at], starts[at + 1] - starts[at]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    out = flat[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
    return out, ends[np.concatenate([[0], np.cumsum(counts)])]


def slices(texts: list[str], most: int = 2_000_000) -> Iterable[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``most`` characters each (a longer text stands alone)."""
    return ranges(map(len, texts), most)


def ranges(sizes: Iterable[int], most: int) -> Iterable[tuple[int, int]]:
    """Ranges of neighbours whose sizes add up to ``most`` at most (a larger one stands alone)."""
    begin = total = end = 0
    for end, size in enumerate(sizes, 1):
        if total and total + size > most:
            yield begin, end - 1
            begin, total = end - 1, 0
        total += size
    if begin < end:
        yield begin, end
