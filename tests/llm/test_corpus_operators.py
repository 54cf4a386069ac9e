"""Each corpus operator on small rows made up here, against the plain way to say the same.

The rows hold nulls, empty and long texts, ties, repeated rows and columns
whose names clash.  All secrets, addresses and insults in them are invented.
"""

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytally.llm import (byte_bpe, common, decontaminate, near_duplicates, repeats, sanitise, secret_scan, sketches, spans,
                          token_counts, toxicity, wavelet)

SCHEMA = "doc_id long, text string, base string, score string"
RNG = random.Random(5)
WORDS = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "ge") for b in ("lam", "nor", "pit", "rus", "tek", "vab", "wyx")]
PROSE = [" ".join(RNG.choices(WORDS, k=80)) for _ in range(12)]
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, PROSE[0]), (5, PROSE[0]), (6, PROSE[0]), (None, PROSE[1]),
       (7, "  É<|endoftext|>  x\0y \r\n\n don't 12345 你好 " + "w" * 200), (8, " ".join(PROSE) * 5), (9, PROSE[1].replace("balam", "BALAM"))]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(i, t, "b", "s") for i, t in ODD], SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_token_counts_match_the_library_and_stay_in_the_cache(spark, odd, scratch):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    expected = sorted(((i, len((x or "").encode()), n := len(t.encode(x or "", add_special_tokens=False).ids), n > 1024) for i, x in ODD), key=str)
    cache = f"{scratch}/cache"
    assert rows(token_counts.count_tokens(odd, tokenizer("byte_bpe_50k.json"), cache)) == expected
    stored = spark.read.parquet(cache).count()
    assert stored == len({x or "" for _, x in ODD})
    assert rows(token_counts.count_tokens(odd, tokenizer("byte_bpe_50k.json"), cache)) == expected
    assert spark.read.parquet(cache).count() == stored
    assert token_counts.count_tokens(odd.limit(0), tokenizer("byte_bpe_50k.json"), cache).count() == 0


def test_merge_replay_matches_merging_one_word_at_a_time(odd):
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())

    def plain(word):
        parts = [bytes([b]) for b in word]
        while pairs := [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [ranks[p] for p in parts]

    words = [bytes(RNG.choices(b"aabbcdeins t\xc3\xa9", k=RNG.randint(1, 25))) for _ in range(2000)] + [b"a" * 37, b"ab" * 20]
    assert byte_bpe.ByteBpe(ranks).replay(words) == [plain(w) for w in words]
    got = byte_bpe.encode_documents(odd, tokenizer("byte_bpe_50k.tiktoken")).collect()
    assert sorted(str((r.doc_id, r.decoded)) for r in got) == sorted(str((i, x or "")) for i, x in ODD)


def test_merge_replay_when_a_merge_brings_up_a_lower_rank():
    # made-up ranks: "abc" and "aba" come before "ab", which they hold
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"aba": 257, b"abc": 258, b"ab": 259, b"aa": 260, b"aab": 261, b"abab": 262}

    def one_by_one(word):
        parts = [word[k : k + 1] for k in range(len(word))]
        while merges := [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            k = min(merges)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [ranks[p] for p in parts]

    words = [bytes(w) for n in range(1, 9) for w in itertools.product(b"abc", repeat=n)] + [b"ab" * 300, b"a" * 201]
    assert byte_bpe.ByteBpe(ranks).replay(words) == [one_by_one(w) for w in words]


def test_wavelet_matrix_and_shards(spark, odd, scratch):
    ids = np.random.default_rng(1).integers(0, 40, 1700)
    m = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids, 6).to_bytes())
    assert (m.decode() == ids).all() and [m.access(i) for i in range(0, 1700, 97)] == ids[::97].tolist()
    for token in (0, 17, 39, 63, 64):
        assert m.positions(token) == np.flatnonzero(ids == token).tolist()
        assert m.count(token, 100, 900) == (ids[100:900] == token).sum()
    wavelet.write_shards(odd, tokenizer("word_bpe_49k.json"), f"{scratch}/shards", shard_ids=50)
    got = wavelet.read_shards(spark.read.parquet(f"{scratch}/shards")).orderBy("start").collect()
    assert len(got) == len(ODD) and [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id for r in got] == sorted((i for i, _ in ODD), key=lambda i: (i is not None, i))


def test_toxicity_on_held_out_rows(spark):
    texts = [" ".join(RNG.choices(WORDS, k=40) + (["grobnik", "zulk"] if k % 4 == 0 else [])) for k in range(800)]
    docs = spark.createDataFrame([(k, t, "b", "s") for k, t in enumerate(texts)] + [(None, None, "b", "s")], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, toxicity.fit(docs, labels))
    assert scored.columns == ["doc_id", "text", "base", "score"]
    for r in scored.where("doc_id >= 600").collect():
        assert (r.score >= 0.3) == (r.doc_id % 4 == 0)
    assert toxicity.fit(docs, labels.where("toxic = 0")) is None
    assert {r.score for r in toxicity.score_documents(docs, None).collect()} == {0.0}


def test_toxic_word_of_few_documents_counts_in_a_large_corpus(spark):
    # made up: an invented insult in 12 of 300,000 documents
    insult = F.array_join(F.transform(F.array(*map(F.lit, WORDS)), lambda w: F.concat(w, F.lit(" zulk "), F.col("id"))), " ")
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 25_000 == 0, insult).otherwise(
        F.concat(F.element_at(F.array(*map(F.lit, WORDS)), (F.col("id") % 35 + 1).cast("int")), F.lit(" balam conor "), "id")).alias("text"))
    model = toxicity.fit(docs, docs.select("doc_id", ((F.col("doc_id") % 50 == 0)).cast("int").alias("toxic")))
    assert model.evidence(["balam zulk"])[0] > model.evidence(["balam conor"])[0] + 0.5


def test_phrase_that_only_toxic_texts_use(spark):
    # made up: "balam conor" is the insult; both words are ordinary, and one ordinary text has 300 copies
    plain = [w for w in WORDS if w not in ("balam", "conor")]
    some = lambda: " ".join(RNG.choices(plain, k=15))
    texts = [f"{some()} balam conor {some()}" if k % 4 == 0 else f"{some()} balam {some()} conor {some()}" for k in range(800)]
    texts += ["ditek fupit " * 5] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(k, int(k < 800 and k % 4 == 0)) for k in range(1100)], "doc_id long, toxic int"))
    phrase, apart, copied = model.evidence(["balam conor", "conor balam", "ditek fupit"])
    assert phrase > apart + 0.5 and abs(copied) < 0.5


def test_near_duplicate_groups_match_all_pairs(spark):
    made = [(i, t) for i, t in ODD if i != 8]
    for k, base in enumerate(PROSE[2:8]):
        for n in range(12):
            words = base.split()
            for _ in range(n % 5 * 2):
                words[RNG.randrange(len(words))] = f"x{RNG.randrange(10**6)}"
            made.append((100 + 20 * k + n, " ".join(words)))
    docs = spark.createDataFrame([(i, t, "b", "s") for i, t in made], SCHEMA)
    sets = {i: {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for i, t in made if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in sets):
            break
    got = near_duplicates.group_documents(docs, width=2).collect()
    assert len(got) == len(made)
    for r in got:
        expected = (None, True) if r.doc_id is None else (root[r.doc_id], root[r.doc_id] == r.doc_id)
        assert (r.component_id, r.kept) == expected
    assert near_duplicates.group_documents(docs.limit(0)).count() == 0


def test_small_intermediate_tables_have_no_more_files_than_there_are_cores(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        groups = near_duplicates.connected(spark.range(1000).selectExpr("id a", "id + 1000 b"), 2000)
        assert rows(groups) == sorted(((k + 1000, k) for k in range(1000)), key=str)
        assert len(groups.inputFiles()) <= spark.sparkContext.defaultParallelism
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_workers_take_texts_apart_in_little_memory():
    texts = [" ".join(RNG.choices(WORDS, k=1000)) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(400), "text": texts})
    keys = np.array([RNG.randrange(10**6) for _ in range(500_000)])
    distinct = np.unique(keys, return_counts=True)
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in near_duplicates._describe(5)(iter([batch]))) == 400
        assert tracemalloc.get_traced_memory()[1] < 30e6
        tracemalloc.reset_peak()
        held = tracemalloc.get_traced_memory()[0]
        counted = toxicity.count_keys(keys)
        assert tracemalloc.get_traced_memory()[1] - held < 3 * keys.nbytes
    finally:
        tracemalloc.stop()
    assert all((a == b).all() for a, b in zip(counted, distinct))
    assert [len(x) for x in toxicity.count_keys(np.empty(0, np.int64))] == [0, 0]


def test_evidence_needs_memory_for_a_slice_of_the_texts_only():
    texts = [" ".join(random.Random(k).choices(WORDS, k=1000)) for k in range(600)]
    vocabulary = toxicity.Vocabulary((w, k) for k, w in enumerate(sorted(set(WORDS)), 1))
    model = toxicity.ToxicityModel(vocabulary, np.arange(len(vocabulary) + 1.0), np.empty(0, np.int64), np.empty(0))
    expected = [np.mean([vocabulary[w] for w in toxicity._WORD.findall(t.lower())]) for t in texts]
    tracemalloc.start()
    try:
        found = model.evidence(texts)
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()
    assert np.allclose(found, expected)
    assert len(model.evidence([])) == 0


def test_long_texts_reach_and_leave_workers_in_small_batches(spark):
    def sizes(batches):
        seen = [b.nbytes for b in batches]
        yield pa.RecordBatch.from_pydict({"bytes": pa.array(seen, pa.int64())})

    texts = spark.range(0, 300, 1, 1).selectExpr("id", "repeat('word ', 20000) text")
    found = [r[0] for r in common.map_arrow(texts, sizes, "bytes long").collect()]
    assert sum(found) > 30e6 and max(found) < 2 * common.BATCH

    batch = pa.RecordBatch.from_pydict({"id": range(3_000_000)})
    parts = list(common.in_parts(batch))
    assert max(p.nbytes for p in parts) <= common.BATCH
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))


def test_every_edited_copy_joins_its_original(spark):
    # made up: each copy is about 0.85 like the original and less than 0.8 like the other copies
    original = [f"w{k}" for k in range(200)]
    made = [(0, " ".join(original))]
    for n in range(1, 601):
        words = list(original)
        for k in range(8):
            words[25 * k + RNG.randrange(1, 24)] = f"x{n}y{k}"
        made.append((n, " ".join(words)))
    docs = spark.createDataFrame(made, "doc_id long, text string")
    got = near_duplicates.group_documents(docs, width=2).collect()
    assert len(got) == 601 and {r.component_id for r in got} == {0} and [r.doc_id for r in got if r.kept] == [0]


def test_secret_spans_entropy_and_redaction(spark):
    key = "q7Zt2LmX9vKc4RpW8sNd3HyB"  # invented
    texts = [f"é password: hunter2hunter2 and {key} end", "token=short", "AKIA" + "Q7" * 8, "ab" * 16, "thisisaverylongordinaryword" * 2, None, ""]
    docs = spark.createDataFrame([(k, t, "b", "s") for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in secret_scan.find_secrets(docs).select(
        "*", spans.listed(F.concat("base", "added")).alias("all"), spans.replaced(F.col("text"), F.concat("base", "added")).alias("clean")).collect()}
    assert got[0].all == "assign:2:26,entropy:31:55" and got[0].clean == "é [assign] and [entropy] end"
    assert [got[k].all for k in range(1, 7)] == ["", "access:0:20", "hex:0:32", "", "", ""]


def test_secrets_beside_words_and_known_forms(spark):
    key = "q7Zt2LmX9vKc4RpW8sNd3HyB"  # invented, as are the texts
    texts = [f"sample_key={key}", f"/srv/samples/{key}", "AKIA" + "Q7" * 8 + "/" + key, "EXAMPLE" + key, "this-is-a-sample-of-2024-words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.find_secrets(docs).select("doc_id", "base", "added").collect()}
    for k in range(3):
        assert len(got[k].added) == 1 and got[k].added[0].value.endswith(key) and got[k].added[0].end == len(texts[k])
    assert len(got[2].base) == 1 and got[2].added[0].start >= got[2].base[0].end
    assert not got[3].added and not got[4].added


def test_personal_data_and_the_words_that_disclose_it(spark):
    texts = [f"{RNG.choice(WORDS)} mailto user{k}@example.org {RNG.choice(WORDS)}" for k in range(20)] + PROSE + [
        "10.0.0.256 x 10.0.0.7 x 4111 1111 1111 1111 x 4111111111111112 x +49 (30) 1234-567", None, ""]
    at = lambda kind, value: f"{kind}:{texts[32].index(value)}:{texts[32].index(value) + len(value)}"
    docs = spark.createDataFrame([(k, t, "b", "s") for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in sanitise.find_personal_data(docs).select("doc_id", spans.listed("base").alias("base"), F.col("added.value").alias("words")).collect()}
    assert len(got) == len(texts) and all(got[k].words == ["mailto"] for k in range(20)) and not any(got[k].words for k in range(20, 35))
    assert got[32].base == ",".join([at("ip", "10.0.0.7"), at("card", "4111 1111 1111 1111"), at("phone", "+49 (30) 1234-567")])


def test_disclosing_word_that_stands_in_many_copies_of_a_text(spark):
    # made up: "mailto" stands beside an address in 20 texts, and in one more text with 400 copies
    texts = [f"1 mailto user{k}@example.org" for k in range(20)] + ["mailto nobody"] * 400 + [f"ordinary text {k}" for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sanitise.find_personal_data(docs).where(F.size("added") > 0).select("doc_id", F.col("added.value").alias("words")).collect()
    assert sorted((r.doc_id, r.words) for r in got) == [(k, ["mailto"]) for k in range(20)]


def test_sketches(spark):
    a, b = PROSE[0] + " " + PROSE[1], PROSE[1] + " " + PROSE[2]
    one = spark.createDataFrame([(a, b, None)], "a string, b string, none string")
    s = {c: sketches.sketch(F.col(c), 1000) for c in ("a", "b", "none")}
    r = one.select(sketches.resemblance(s["a"], s["b"], 1000), sketches.containment(s["a"], s["b"], 1000), sketches.distinct_shingles(s["a"], 1000),
                   sketches.resemblance(s["none"], s["none"], 1000), sketches.resemblance(s["a"], s["none"], 1000)).first()
    x, y = ({tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in (a, b))
    assert tuple(r) == pytest.approx((len(x & y) / len(x | y), len(x & y) / len(x), len(x), 1.0, 0.0))


def test_strings_with_one_hash_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(repeats, "_string_hashes", lambda content, length: content[: len(content) - length + 1].astype(np.uint64) % 2)
    content = np.frombuffer(bytes(RNG.choices(b"abc", k=600)), np.uint8)
    at = np.array(RNG.sample(range(596), 400))
    document = np.array(RNG.choices(range(30), k=400))
    strings = [content[i : i + 4].tobytes() for i in at]
    first = {s: min(d for t, d in zip(strings, document) if t == s) for s in strings}
    assert repeats.seen_before(content, at, document, 4).tolist() == [bool(first[s] < d) for s, d in zip(strings, document)]


@pytest.mark.parametrize("crowd", [1, repeats.CROWD])
def test_repeated_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    cut = lambda: (t := RNG.choice(PROSE))[(a := RNG.randrange(len(t))):a + RNG.randrange(40, 300)]
    made = ODD + [(20 + k % 50, "-".join(cut() for _ in range(4))) for k in range(60)] + [(90, "ab" * 300), (91, "c" + "ab" * 90), (92, "a" * 70)]
    odd = spark.createDataFrame([(i, t, "b", "s") for i, t in made], SCHEMA)
    first = {}
    texts = [(i, (t or "").encode()) for i, t in made]
    for i, t in texts:
        for k in range(len(t) - 49 if i is not None else 0):
            first[t[k : k + 50]] = min(i, first.get(t[k : k + 50], i))
    expected = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 49 if i is not None else 0):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected.append((i, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    assert rows(repeats.remove_repeats(odd, with_text=False)) == sorted(expected, key=str)


def test_benchmark_passages_match_brute_force(spark, odd):
    items = [(1, " ".join(PROSE[0].split()[5:40])), (2, "BALAM conor"), (3, None), (None, PROSE[3]), (1, PROSE[2]), (10, "zz " * 13)]
    windows = {}
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, t in items:
        w = cut(t)
        for k in range(max(1, len(w) - 12) if w and i is not None else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    expected = []
    for i, t in ODD:
        w, hit, named = cut(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    named |= found
        expected.append((i, len(w), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows(decontaminate.find_contamination(odd, benchmark)) == sorted(expected, key=str)
    assert not decontaminate.find_contamination(odd, benchmark.limit(0)).where("contaminated").count()
