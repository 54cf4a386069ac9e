"""Collocations, trie encoding and Merkle manifests against plain versions of the same.

All texts are made up here.
"""

import collections
import gc
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from skytally.llm import collocations, merkle, trie_bpe

RNG = random.Random(11)
ODD_TEXTS = [None, "", " \n\t ", "A b, a b. A\tB\x01! a\x01 b", "É é\x0bé", "z" * 5000, "a b " * 300, "<|endoftext|>x <|endoftext|>", "don't  stop\r\n12345 你好 ऄࢗ"]


def plain_collocations(rows, least, top):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    out = collections.defaultdict(list)
    for (lang, words), a in found.items():
        if any(g == lang and len(w) > len(words) and f >= a and inside(words, w) for (g, w), f in found.items()):
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, rank, p.decode(), -a, l, r, totals[lang], -s) for lang, rows in out.items()
                  for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1))


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_plain_counting(spark, top):
    words = ["ba", "CO", "di\x01", "é", "fu", "ge", "a", "b"]
    rows = [(lang, t) for t in ODD_TEXTS for lang in ("en", None)]
    for _ in range(150):
        text = "".join(RNG.choice(words + ["ba co di\x01", "fu ge fu ge fu"]) + RNG.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for _ in range(40))
        rows.append((RNG.choice(["en", "fr", None, "und"]), text))
    docs = spark.createDataFrame([(t, lang, 1, "x") for lang, t in rows], "text string, lang string, n int, phrase string")
    got = sorted(tuple(r) for r in collocations.find_collocations(docs, 12, top).collect())
    assert got == plain_collocations(rows, 12, top) and len(got) > 20
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_scores_of_very_large_counts_are_exact(spark, monkeypatch):
    a, l, r, n = 10**12 + 7, 10**12 + 9, 10**12 + 13, 9 * 10**15 + 1
    counts = spark.createDataFrame([("en", "x", l, n), ("en", "y", r, n), ("en", "x y", a, n)], "lang string, phrase string, f long, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, least: counts)
    assert [r.score for r in collocations.find_collocations(counts).collect()] == [1000 * a * n // (l * r)]


def test_trie_encoding_matches_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation(), library.no_padding()
    parts = ["the", "ing", "tion", " ", " ", "aa", "a", "'s", "é", "\n", "  ", "0", "12", "==", "-", "好", "<|endoftext|>", "\x00"]
    texts = ODD_TEXTS + ["".join(RNG.choices(parts, k=RNG.randint(1, 40))) for _ in range(2000)] + ["a" * n for n in range(60)]
    docs = spark.createDataFrame([(k // 2, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, ids int")
    expected = []
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((k // 2, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), ids, decoded))
    assert sorted(tuple(r) for r in trie_bpe.encode_documents(docs, path).collect()) == sorted(expected)
    assert trie_bpe.encode_documents(docs.limit(0), path).count() == 0


def plain_manifest(rows):
    digest = lambda *x: hashlib.sha256("".join(x).encode()).hexdigest()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row: digest(*map(field, row))

    def climb(nodes):
        """The root of a list of nodes, and what stands beside the way of each."""
        ways = [[] for _ in nodes]
        below = [[k] for k in range(len(nodes))]
        while len(nodes) > 1:
            for k in range(len(nodes)):
                run = range(k - k % 3, min(k - k % 3 + 3, len(nodes)))
                for x in below[k]:
                    ways[x].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
            below = [sum(below[k : k + 3], []) for k in range(0, len(nodes), 3)]
            nodes = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
        return nodes[0], ways

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    done = {}
    for s in order:
        members = sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        done[s] = members, *climb([leaf(r) for r in members])
    root, above = climb([done[s][1] for s in order])
    for s, up in zip(order, above):
        members, subroot, ways = done[s]
        for row, way in zip(members, ways):
            yield row, leaf(row), subroot, root, way + up, digest(*(a + b for a, b in way + up))


def test_manifest_matches_hashing_by_hand(spark):
    sizes = {"a": 2187 * 3 + 1, "é": 2188, "z": 1, None: 3, "": 10, "A": 27, "b": 28}
    rows = [(None if k == 5 and s == "b" else 1000 * n + k - k % 2 * (s == ""), s, RNG.choice(["en", None]), k, RNG.choice([None, "", "x\ny é", "x"]))
            for n, (s, size) in enumerate(sizes.items()) for k in range(size)]
    docs = spark.createDataFrame([(*r, "extra", "extra") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, tree string, node string")
    received = docs.withColumn("received_text", F.replace("text", F.lit("\n"), F.lit("")))
    got = sorted((tuple(r) for r in merkle.verify_received(received).collect()), key=str)
    expected = []
    for row, leaf, subroot, root, way, proof in plain_manifest(rows):
        node = next(plain_manifest([(*row[:4], (row[4] or "").replace("\n", "") if row[4] is not None else None)]))[1]
        for left, right in way:
            node = hashlib.sha256((left + node + right).encode()).hexdigest()
        expected.append((row[0], leaf, subroot, root, proof, node, node == root))
    assert got == sorted(expected, key=str)
    assert {r[-1] for r in got} == {True, False}
    assert merkle.manifest(docs.limit(0)).count() == 0


def test_token_files_hold_the_ids_of_the_library(spark, scratch):
    import zlib

    import numpy as np
    from tokenizers import Tokenizer

    from skytally.llm import wavelet

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation(), library.no_padding()
    parts = ["The", "a", "É", "é.", "x,", "..", "),", " ", "  ", "\n", "\xa0", "<|ENDOFTEXT|>", "<|endoftext|>", "'S", "3.5", "好", "İ", "ß", "Ab.Cd"]
    texts = ODD_TEXTS + ["".join(RNG.choices(parts, k=RNG.randint(0, 25))) for _ in range(1000)]
    wavelet.write_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, f"{scratch}/shards", shard_ids=4000)
    expected, start = [], 0
    for k, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in wavelet.read_shards(spark.read.parquet(f"{scratch}/shards")).collect()) == expected


def test_encoder_leaves_nothing_to_the_garbage_collector():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        coder = trie_bpe.TrieBpe(f.read())
    gc.collect()
    gc.disable()
    try:
        coder.encode([" ".join(f"word{k}x{k * k}" for k in range(2000))])
        assert gc.collect() < 100
    finally:
        gc.enable()
