"""Byte-level BPE by replaying the merges over a corpus of words.

Encoding one word at a time looks for its best merge again and again.  Here
the distinct words of a slice of the corpus are laid out in one sequence of
symbols with an inverted index from merge to the positions where it applies.
Merges are taken in rank order; each one visits its own positions and updates
the index for the neighbours it touched, and nothing else.  Words don't wait for
each other: in one pass every word takes the first merge that the index has for it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from skytally.llm.common import PieceTable, file_digest, gather, independent_pieces, map_arrow, slices, worker_encoder

# The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 200  # bytes; a longer word could take very many passes


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        by_id = dict(zip(ranks.values(), ranks.keys()))
        self.tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.merged: dict[tuple[int, int], int] = {}
        self.byte_merges = np.full((257, 257), -1)  # 256 stands between words
        pairs = {}
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_merges[token[0], token[1]] = rank
            for k in range(1, len(token)):
                if (left := ranks.get(token[:k])) is not None and (right := ranks.get(token[k:])) is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array([*sorted(pairs), 2**62])
        self.pair_merges = np.array([*(pairs[k] for k in self.pairs[:-1].tolist()), -1])
        self.token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.token_starts = np.concatenate([[0], np.cumsum([len(t) for t in self.tokens])])
        self.table = PieceTable(self.encode_pieces)

    def _merge_of(self, left: int, right: int) -> int:
        """The token that two neighbours merge into, or -1."""
        pair = (left, right)
        got = self.merged.get(pair)
        if got is None:
            if len(self.merged) > 500_000:
                self.merged.clear()
            got = self.merged[pair] = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        return got

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_merge_of`` for arrays; -1 too where a symbol is negative."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], key)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_merges[at], -1)

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word, all merges applied in rank order over all words at once."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        alone = lengths > LONG
        short = [w for w, long in zip(words, alone.tolist()) if not long]
        ids, again = self._replay_short(short) if short else ([], [])
        for k, got in zip(again, self.replay_long([short[k] for k in again])):
            ids[k] = got
        rest, some = iter(self.replay_long([w for w in words if len(w) > LONG])), iter(ids)
        return [next(rest if long else some) for long in alone.tolist()]

    def _replay_short(self, words: list[bytes]) -> tuple[list[list[int]], list[int]]:
        """Ids of each word, and which words have to be done again one merge at a time."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.ones(len(owner), bool)
        inside[np.cumsum(lengths) - 1] = False
        content = np.full(len(owner), 256)
        content[inside] = np.frombuffer(b"".join(words), np.uint8)
        symbols = np.array([*self.byte_ids, -1])[content]
        after, before = np.arange(1, len(owner) + 1), np.arange(-1, len(owner) - 1)
        after[-1] = before[0] = len(owner) - 1  # the end of the last word, which merges with nothing
        merge = np.append(self.byte_merges[content[:-1], content[1:]], -1)
        first = np.empty(len(words), np.int64)
        again = np.zeros(len(words), bool)
        index = np.flatnonzero(merge >= 0)
        while len(index):
            index = index[np.argsort(merge[index], kind="stable")]  # the positions of each merge, in rank order
            first[owner[index[::-1]]] = merge[index[::-1]]  # what is written last stays: the lowest rank of a word
            p = np.sort(index[merge[index] == first[owner[index]]])
            # of neighbours that overlap, as in "aaa", every other one merges
            k = np.arange(len(p))
            begins = np.append(True, after[p[:-1]] != p[1:])
            p = p[(k - np.maximum.accumulate(np.where(begins, k, 0))) % 2 == 0]
            q = after[p]
            r = after[q]
            made = first[owner[p]]
            # a lower rank that comes up between several merges of a word belongs before the later ones;
            # "abab" passes through "ab" + "a" when its first half has merged
            close = np.flatnonzero(r[:-1] == p[1:])
            between = self._merges_of(made[close], symbols[r[close]])
            again[owner[p[close[(between >= 0) & (between < made[close])]]]] = True
            symbols[p], symbols[q], merge[q] = made, -2, -1
            after[p], before[r] = r, p
            o = before[p]
            index = np.concatenate([index, o[merge[o] < 0]])
            for x in (o, p):
                merge[x] = self._merges_of(symbols[x], symbols[after[x]])
                again[owner[p[(merge[x] >= 0) & (merge[x] < made)]]] = True
            index = index[merge[index] >= 0]
        symbols = symbols[symbols != -2]
        ends = np.flatnonzero(symbols == -1).tolist()
        ids = symbols.tolist()
        return [ids[a:b] for a, b in zip([0, *(e + 1 for e in ends)], ends)], np.flatnonzero(again).tolist()

    def replay_long(self, words: list[bytes]) -> list[list[int]]:
        """As ``replay``, one position at a time; the work hardly grows faster than the words, however long they are."""
        symbols: list[int] = []
        owner: list[int] = []
        for k, word in enumerate(words):
            symbols += [self.byte_ids[b] for b in word]
            symbols.append(-1)
            owner += [k] * (len(word) + 1)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        where: dict[int, list[int]] = {}
        merge_of = self._merge_of
        for p in range(len(symbols) - 1):
            if symbols[p] >= 0 and symbols[p + 1] >= 0 and (m := merge_of(symbols[p], symbols[p + 1])) >= 0:
                where.setdefault(m, []).append(p)
        queue = list(where)
        heapq.heapify(queue)
        while queue:
            merge = heapq.heappop(queue)
            positions = where.pop(merge, None)
            if positions is None:
                continue
            positions.sort()
            waiting = -1  # a word that got a merge of lower rank has to do that first
            for p in positions:
                if owner[p] == waiting:
                    if merge not in where:
                        where[merge] = []
                        heapq.heappush(queue, merge)
                    where[merge].append(p)
                    continue
                q = after[p]
                if symbols[p] < 0 or symbols[q] < 0 or merge_of(symbols[p], symbols[q]) != merge:
                    continue  # a neighbour has changed since
                symbols[p], symbols[q] = merge, -2
                after[p] = r = after[q]
                before[r] = p
                for a, b in ((before[p], p), (p, r)):
                    if a >= 0 and symbols[a] >= 0 and symbols[b] >= 0 and (m := merge_of(symbols[a], symbols[b])) >= 0:
                        if m not in where:
                            where[m] = []
                            heapq.heappush(queue, m)
                        where[m].append(a)
                        if m < merge:
                            waiting = owner[p]
        out, ids = [], []
        for s in symbols:
            if s >= 0:
                ids.append(s)
            elif s == -1:
                out.append(ids)
                ids = []
        return out

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece of text; the words of all pieces are merged together."""
        cut = [[w.encode("utf-8", "replace") for w in self.pattern.findall(p)] for p in pieces]
        ids = {w: [self.ranks[w]] for w in set().union(*cut) if w in self.ranks}
        rest = [w for w in set().union(*cut) if w not in ids]
        ids.update(zip(rest, self.replay(rest)))
        return [[i for w in words for i in ids[w]] for words in cut]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text starts in it."""
        return self.table.ids_of([independent_pieces(t) for t in texts])

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids."""
        flat, at = gather(self.token_bytes, self.token_starts, ids.astype(np.int64), np.diff(starts))
        return [flat[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]


def _codec(content, version: str) -> ByteBpe:
    return worker_encoder(("merge replay", version), lambda: ByteBpe(read_ranks(content.value)))


def _shared(df: DataFrame, rank_file: str):
    with open(rank_file, "rb") as f:
        content = f.read()
    return df.sparkSession.sparkContext.broadcast(content), file_digest(content)


def encode_documents(docs: DataFrame, rank_file: str, with_ids: bool = True) -> DataFrame:
    """Encode and decode every text.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers), ``decoded_sha256`` (of the bytes decoded
    from the ids) and, if asked for, ``ids`` and ``decoded``.  A null text is
    empty and has no ids; repeated rows each keep their row.  Rows stay where
    they are read: nothing is shuffled.
    """
    content, version = _shared(docs, rank_file)
    kinds = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    kinds |= {"ids": "array<int>", "decoded": "string"} if with_ids else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content, version)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in slices(texts):
                ids, starts = codec.encode(texts[a:b])
                decoded = codec.decode(ids, starts)
                runs = [ids[i:j] for i, j in zip(starts[:-1], starts[1:])]
                columns = [batch.column("doc_id").slice(a, b - a), pa.array(np.diff(starts)),
                           pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in runs]),
                           pa.array([hashlib.sha256(x).hexdigest() for x in decoded])]
                if with_ids:
                    columns += [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32))),
                                pa.array([x.decode("utf-8", "replace") for x in decoded])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *kinds])

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), run, f"doc_id {key}, " + ", ".join(f"{k} {v}" for k, v in kinds.items()), encodes=True)
