"""BPE over a trie of distinct words, so that words with a common start share its encoding.

The encoding of a text ends with one token, and what stands before that token
is encoded as if it stood alone.  So the last token of every prefix says all about
the prefix.  The distinct new words of a slice of the corpus become a trie, and a
depth-first walk gives each of its nodes the last token there: the only one that
ends at the node and may follow the last token of the prefix before it.  Every
shared start is worked out once.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from skytally.llm.byte_bpe import SPLIT_PATTERN
from skytally.llm.common import file_digest, independent_pieces, map_arrow, slices, worker_encoder

_KEPT = 800_000  # pieces whose ids a worker keeps for later batches
_LONG = 64  # characters of a piece that is not kept
BYTES = [bytes((b,)) for b in range(256)]
# Letters whose class is the same in all versions of Unicode that the libraries at hand know.
_SETTLED = re.compile("[\\0-\u052f\u2010-\u2060\u3040-\u3096\u30a0-\u30ff\u4e00-\u9fea\uac00-\ud7a3]*")


def byte_letters() -> dict[str, int]:
    """The visible letter that stands for each byte in byte-level vocabularies, and the byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TrieBpe:
    """Encoder and decoder for a byte-level BPE model of the *tokenizers* library."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model)
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        described = json.loads(model)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        letters = byte_letters()
        self.letters = letters
        vocabulary = {t: i for t, i in described["model"]["vocab"].items() if t not in self.special}
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items()}
        self.token_bytes |= {i: t.encode("utf-8") for t, i in self.special.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        # the merge that makes each token, and its two halves
        self.made = {vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b]) for rank, (a, b) in enumerate(pairs)}
        self.starts = {i: self._edge(i, 1) for i in vocabulary.values()}
        self.ends = {i: self._edge(i, 2) for i in vocabulary.values()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.ids = {self.token_bytes[i]: i for i in vocabulary.values() if self._stands(i)}
        self.lengths: dict[int, list[int]] = {}  # of the tokens that end with each byte
        for last, n in sorted({(t[-1], len(t)) for t in self.ids}):
            self.lengths.setdefault(last, []).append(n)
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")" if self.special else r"(?!)")
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.words: dict[bytes | str, tuple[bytes, bytes]] = {}
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def _edge(self, token: int, half: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge while merges build ``token``, each with the rank that replaces it."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self.made:
                return edge[::-1]
            until, token = self.made[token][0], self.made[token][half]

    def _first_merge(self, left: int, right: int) -> tuple[int, int] | None:
        """The tokens of the first merge across the border of two neighbours while both are built; None if they stay apart."""
        ends, starts = self.ends[left], self.starts[right]
        a = b = 0
        while True:
            (x, x_until), (y, y_until) = ends[a], starts[b]
            rank = self.merges.get((x, y))
            # of equal merges the one further left comes first
            if rank is not None and rank < x_until and rank <= y_until:
                return x, y
            if x_until == y_until == float("inf"):
                return None
            if x_until <= y_until:
                a += 1
            else:
                b += 1

    def _stands(self, token: int) -> bool:
        """Whether the bytes of a token are encoded as that token."""
        return token not in self.made or self._first_merge(*self.made[token][1:]) == self.made[token][1:]

    def _follows(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens can stand side by side; the answer is kept."""
        if len(self.pairs) > 1_000_000:
            self.pairs.clear()
        got = self.pairs[pair] = self._first_merge(*pair) is None
        return got

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """Ids of distinct words by one walk over their trie."""
        root: dict = {}
        for word in words:
            node = root
            for byte in word:
                node = node.setdefault(byte, {})
            node[-1] = None  # a word ends here
        out = {b"": []} if root.pop(-1, 0) is None else {}
        last: list[int] = []  # the last token of each prefix on the way to the current node
        waiting = [(bytes((byte,)), node) for byte, node in root.items()]
        ids, lengths, pairs = self.ids, self.lengths, self.pairs
        while waiting:
            path, node = waiting.pop()
            depth = len(path)
            del last[depth - 1 :]
            for n in lengths[path[-1]]:
                token = ids.get(path[-n:])
                if token is None:
                    continue
                if n < depth:
                    pair = last[depth - n - 1], token
                    follows = pairs.get(pair)
                    if not (self._follows(pair) if follows is None else follows):
                        continue
                last.append(token)
                break
            for byte, below in node.items():
                if byte >= 0:
                    waiting.append((path + BYTES[byte], below))
                else:
                    tokens, at = [], depth
                    while at:
                        token = last[at - 1]
                        tokens.append(token)
                        at -= len(self.token_bytes[token])
                    out[path] = tokens[::-1]
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids of new pieces, as decimal text, and the bytes decoded from them."""
        cut = [self._words(p) for p in pieces]
        words = set().union(*cut).difference(self.words)
        for word, ids in self.encode_words([w for w in words if isinstance(w, bytes)]).items():
            self._keep(word, ids)
        for word in words:
            if isinstance(word, str):
                self._keep(word, [self.special[word]])
        known = self.words
        for piece, of in zip(pieces, cut):
            if len(of) == 1:
                self.known[piece] = known[of[0]]
            else:
                found = [known[w] for w in of]
                self.known[piece] = b"".join([f[0] for f in found]), b"".join([f[1] for f in found])

    def _keep(self, word: bytes | str, ids: list[int]) -> None:
        self.words[word] = "".join([f"{i}," for i in ids]).encode(), b"".join([self.token_bytes[i] for i in ids])

    def _words(self, piece: str) -> list[bytes | str]:
        """The bytes of each word; a special token inside the text stands alone, as a string."""
        if piece[1:].isalpha() and piece[0] == " " and _SETTLED.fullmatch(piece):
            return [piece.encode("utf-8")]
        if self.specials.search(piece):
            parts = self.specials.split(piece)
            return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._words(part))]
        if _SETTLED.fullmatch(piece):
            return [w.encode("utf-8") for w in self.pattern.findall(piece)]
        return [bytes(map(self.letters.__getitem__, w)) for w, _ in self.cut(piece)]

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Per text its ids, each followed by a comma, and the bytes decoded from them."""
        for kept in (self.known, self.words):
            if len(kept) > _KEPT:
                kept.clear()
        cut = [independent_pieces(t) for t in texts]
        new = list(set().union(*cut).difference(self.known))
        # A trie has no reference cycles, and searching its many nodes for some takes a third of the time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            self._learn(new)
        finally:
            if collecting:
                gc.enable()
        out = []
        for pieces in cut:
            found = list(map(self.known.__getitem__, pieces))
            out.append((b"".join([f[0] for f in found]), b"".join([f[1] for f in found])))
        for piece in new:
            if len(piece) > _LONG:
                del self.known[piece]
        return out


def encode_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """Encode and decode every text as the *tokenizers* library does.

    ``tokenizer_file`` is a byte-level BPE model of that library.  Special tokens
    inside a text count as such; none is added around it.  Returns ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids, joined by commas), ``decoded_sha256`` (of the text
    decoded from the ids) and, if asked for, ``ids`` and ``decoded``.  A null text is empty
    and has no ids; repeated rows each keep their row.  Rows stay where they are read.
    """
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    version = file_digest(content)
    model = docs.sparkSession.sparkContext.broadcast(content.decode("utf-8"))
    kinds = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    kinds |= {"ids": "array<int>", "decoded": "string"} if with_ids else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_encoder(("trie", version), lambda: TrieBpe(model.value))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in slices(texts):
                coded = coder.encode(texts[a:b])
                decoded = [text.decode("utf-8", "replace") for _, text in coded]
                columns = [batch.column("doc_id").slice(a, b - a), pa.array([ids.count(b",") for ids, _ in coded], pa.int64()),
                           pa.array([hashlib.sha256(ids[:-1]).hexdigest() for ids, _ in coded]),
                           pa.array([hashlib.sha256(text.encode("utf-8")).hexdigest() for text in decoded])]
                if with_ids:
                    columns += [pa.array([list(map(int, ids.split(b",")[:-1])) for ids, _ in coded], pa.list_(pa.int32())), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *kinds])

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), run, f"doc_id {key}, " + ", ".join(f"{k} {v}" for k, v in kinds.items()), encodes=True)
