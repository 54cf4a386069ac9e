"""Token-id files as wavelet matrices.

A shard keeps the ids of neighbouring documents as bit planes.  Plane *l*
holds bit *l* of every id, from the highest, after a stable partition by all
higher bits.  With a count of ones every 512 bits, one file answers which id
stands at a position, how often an id occurs in a range, and where.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.common import PieceTable, file_digest, gather, map_arrow, ranges

BLOCK = 512
_HEADER = struct.Struct("<4sIQ")
_tables: dict[str, PieceTable] = {}


class WaveletMatrix:
    """A sequence of ids below ``2 ** len(planes)`` with access, count and lookup."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes  # each plane: packed bits, the first in the lowest bit
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        x = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for level in range(bits - 1, -1, -1):
            ones = (x & x.dtype.type(1 << level)).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            x = np.concatenate([x[~ones], x[ones]])
        return cls(len(ids), planes)

    @property
    def ranks(self) -> list[np.ndarray]:
        """Ones before each block of a plane, and in all of it at the end."""
        if self._ranks is None:
            self._ranks = []
            for plane in self.planes:
                blocks = np.zeros(-(-self.n // BLOCK) * BLOCK // 8, np.uint8)
                blocks[: len(plane)] = plane
                ones = np.bitwise_count(blocks).reshape(-1, BLOCK // 8).sum(1, dtype=np.int64)
                self._ranks.append(np.concatenate([[0], np.cumsum(ones)]))
        return self._ranks

    def _ones_before(self, level: int, i: int) -> int:
        block, plane = i // BLOCK, self.planes[level]
        part = plane[block * BLOCK // 8 : i // 8]
        got = int(self.ranks[level][block]) + int(np.bitwise_count(part).sum())
        return got + (int(plane[i // 8]) & ((1 << i % 8) - 1)).bit_count() if i % 8 else got

    def _zeros(self, level: int) -> int:
        return self.n - int(self.ranks[level][-1])

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[i // 8]) >> i % 8 & 1, self._ones_before(level, i)
            value = value << 1 | bit
            i = self._zeros(level) + ones if bit else i - ones
        return value

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, begin), self._ones_before(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                begin, end = self._zeros(level) + a, self._zeros(level) + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often an id occurs from ``begin`` to before ``end``."""
        a, b = self._range(token, begin, self.n if end is None else end) if token >> len(self.planes) == 0 else (0, 0)
        return b - a

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) bit of that value in a plane."""
        ranks = self.ranks[level]
        before = ranks if bit else np.minimum(np.arange(len(ranks)) * BLOCK, self.n) - ranks
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def positions(self, token: int) -> list[int]:
        """Every position of an id, ascending."""
        if token >> len(self.planes):
            return []
        out = []
        for i in range(*self._range(token, 0, self.n)):
            for level in range(len(self.planes) - 1, -1, -1):
                bit = token >> (len(self.planes) - 1 - level) & 1
                i = self._select(level, bit, i - self._zeros(level) * bit)
            out.append(i)
        return out

    def decode(self) -> np.ndarray:
        """All ids, from the lowest plane up: each plane undoes one stable partition."""
        x = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            zeros = self.n - int(np.count_nonzero(ones))
            x[zeros:] |= x.dtype.type(1 << shift)
            back = np.empty_like(x)
            back[~ones], back[ones] = x[:zeros], x[zeros:]
            x = back
        return x

    def to_bytes(self) -> bytes:
        return _HEADER.pack(b"WVM1", len(self.planes), self.n) + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, content: bytes) -> WaveletMatrix:
        magic, bits, n = _HEADER.unpack_from(content)
        if magic != b"WVM1":
            raise ValueError("not a wavelet matrix")
        width = -(-n // 8)
        raw = np.frombuffer(content, np.uint8, offset=_HEADER.size)
        return cls(n, [raw[k * width : (k + 1) * width] for k in range(bits)])


def _word_table(model: str, version: str) -> PieceTable:
    if version not in _tables:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # a-z pass the model's normaliser and splitter unchanged
        plain = Tokenizer.from_str(model)
        plain.no_truncation()
        plain.no_padding()
        plain.normalizer, plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        ends = np.zeros(tokenizer.get_vocab_size(), bool)
        ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

        def alone(words: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

        def together(words: list[str], by: Tokenizer) -> list[list[int]]:
            """Ids of words of letters, which end with one word-end token each: many words make one text."""
            out = []
            groups = [words[k : k + 500] for k in range(0, len(words), 500)]
            for group, e in zip(groups, by.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
                ids = e.ids
                at = (np.flatnonzero(ends[ids]) + 1).tolist()
                out += [ids[a:b] for a, b in zip([0, *at], at)] if len(at) == len(group) else alone(group)
            return out

        def encode(words: list[str]) -> list[list[int]]:
            plain_letters = [w for w in words if w.isascii() and w.isalpha() and w.islower()]
            ids = dict(zip(plain_letters, together(plain_letters, plain)))
            letters = [w for w in words if w not in ids and w.isalpha()]
            ids.update(zip(letters, together(letters, tokenizer)))
            others = [w for w in words if w not in ids]
            ids.update(zip(others, alone(others)))
            return [ids[w] for w in words]

        _tables[version] = PieceTable(encode)
    return _tables[version]


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, distinct ones numbered, and how many each text has.

    Texts are lower-cased here, so that fewer words differ.  Not so those with ``<|``, where
    a special token may stand, which the tokenizer finds only in lower case; it
    lower-cases the rest itself.  A full stop or comma between a letter and a blank is a token of its own.
    """
    texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    texts = pc.replace_substring_regex(texts, r"([A-Za-z0-9])([.,])(\s|$)", r"\1 \2\3")
    split = pc.ascii_split_whitespace(texts)
    words, counts = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
    return words.dictionary_encode(), counts.astype(np.int64)


SHARD_SCHEMA = "part int, seq int, n_ids long, docs array<{key}>, lengths array<int>, matrix binary"


def write_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1, shard_ids: int = 4_000_000) -> None:
    """Encode every text and write the ids as wavelet shards below ``path``.

    Documents are dealt out by ranges of ``doc_id`` and sorted, so the shards
    in order of (``part``, ``seq``) hold all of them in ascending order (null
    ids first, repeated rows next to each other).  ``end_id`` closes each
    document; a null text is empty and has that id alone.  A shard is closed
    at ``shard_ids`` ids, or after the document that passes them.

    The tokenizer must drop white space and lower-case its input: words are
    encoded once each and their ids joined.
    """
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    version = file_digest(content)
    model = docs.sparkSession.sparkContext.broadcast(content.decode("utf-8"))
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        table = _word_table(model.value, version)
        bits = (Tokenizer.from_str(model.value).get_vocab_size() - 1).bit_length()
        part, seq, held, names, lengths = TaskContext.get().partitionId(), 0, [], [], []

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"part": part, "seq": seq, "n_ids": len(ids), "docs": names, "lengths": lengths,
                   "matrix": WaveletMatrix.build(ids, bits).to_bytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("part", pa.int32()), ("seq", pa.int32()), ("n_ids", pa.int64()), ("docs", pa.list_(kind)),
                 ("lengths", pa.list_(pa.int32())), ("matrix", pa.binary())]))

        for batch in batches:
            kind = batch.column("doc_id").type
            doc_ids, texts = batch.column("doc_id").to_pylist(), pc.fill_null(batch.column("text"), "")
            sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
            for a, b in ranges(sizes, 4_000_000):
                words, counts = _words(texts.slice(a, b - a))
                ids, starts = gather(*table.ids_of_each(words.dictionary.to_pylist()), words.indices.to_numpy(), counts)
                held.append(np.insert(ids, starts[1:], end_id).astype(np.uint16 if bits <= 16 else np.uint32))
                names += doc_ids[a:b]
                lengths += (np.diff(starts) + 1).tolist()
                if sum(map(len, held)) >= shard_ids:
                    yield shard()
                    seq, held, names, lengths = seq + 1, [], [], []
        if held:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_arrow(ordered, run, SHARD_SCHEMA.format(key=key)).write.parquet(path)


def read_shards(shards: DataFrame) -> DataFrame:
    """Per document of the shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all shards.
    """
    key = shards.schema["docs"].dataType.elementType.simpleString()
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # one row for each part, however many documents it holds
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    own = F.sum("n_ids").over(Window.partitionBy("part").orderBy("seq")) - F.col("n_ids")
    starts = shards.select("part", "seq", own.alias("own")).join(parts, "part")
    starts = starts.select("part", "seq", (F.col("own") + F.col("part_start")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                names = batch.column("docs")[k].values
                lengths = np.asarray(batch.column("lengths")[k].values, np.int64)
                ids = WaveletMatrix.from_bytes(batch.column("matrix")[k].as_py()).decode().astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, lengths)]
                rows = len(names)
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(np.full(rows, batch.column("part")[k].as_py(), np.int32)),
                     pa.array(np.full(rows, batch.column("seq")[k].as_py(), np.int32)), pa.array(ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "part", "seq", "own_start", "n_tokens", "ids_crc32"])

    schema = f"doc_id {key}, part int, seq int, own_start long, n_tokens long, ids_crc32 long"
    read = map_arrow(shards.select("part", "seq", "docs", "lengths", "matrix"), run, schema)
    return read.join(starts, ["part", "seq"]).select(
        "doc_id", (F.col("own_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
