"""Spans of secrets and personal data against plain Python.

All keys, addresses and numbers in the texts are invented for the tests.
"""

import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from skytally.llm import sanitise, secret_scan, spans

RNG = random.Random(11)
KEY = "q7Zt2LmX9vKc4RpW8sNd3HyB"
PARTS = ["password", "Token", "api_key", "=", ": ", "'", '"', " ", "\n", "é", "𝛼", "AKIA", "Q7" * 6, "ab12" * 8, "hunter2hunter2", KEY, "/", ".", "@",
         "mail.example", "user", "10.0.0.7", "256.1.1.1", "4111 1111 1111 1111", "4111-1111", "+49 (30) 1234-567", "+1", "12", "-", "word"]
TEXTS = ["".join(RNG.choices(PARTS, k=RNG.randrange(40))) for _ in range(1500)]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def only_digits(value):
    return re.sub("[^0-9]", "", value)


SECRETS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
]
PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(only_digits(m[0])) <= 19 and luhn(only_digits(m[0]))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only_digits(m[0])) <= 15),
]


def expected(kinds, text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, keep) in enumerate(kinds) for m in re.finditer(pattern, text) if keep(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


@pytest.mark.parametrize("find, kinds", [(secret_scan.find_secrets, SECRETS), (sanitise.find_personal_data, PERSONAL)])
def test_known_forms_match_plain_patterns(spark, find, kinds):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = find(docs).select("doc_id", spans.listed("base").alias("base"), "base", "added").toDF("doc_id", "listed", "base", "added").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id]
        assert r.listed == expected(kinds, text)
        assert all(text[s.start : s.end].lower() == s.value.lower() for s in r.base + r.added)
        assert not any(a.start < b.end and b.start < a.end for a in r.added for b in r.base)


def test_random_strings_match_a_recounted_window(spark):
    strings = ["".join(RNG.choices("abcdef0123456789" if k % 3 else "aB3xY9/zQ7", k=RNG.randrange(20, 31))) for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(strings)), "doc_id long, text string")
    for r in secret_scan.find_secrets(docs).collect():
        text, limit = strings[r.doc_id], secret_scan.HEX_BITS if re.fullmatch("[0-9a-fA-F]+", strings[r.doc_id]) else secret_scan.MIXED_BITS
        bits = [-sum((n := w.count(c) / 20) * math.log2(n) for c in set(w)) for k in range(len(text) - 19) for w in [text[k : k + 20]]]
        if any(abs(b - limit) < 1e-9 for b in bits):
            continue  # rounding decides
        over = [k for k, b in enumerate(bits) if b > limit]
        part = text[over[0] : over[-1] + 20] if over else ""
        # the strings hold no words, so only parts of one kind of symbol are allowed
        assert [s.value for s in r.added] == ([part] if part and not re.fullmatch(r"[A-Za-z_/=+-]+|[0-9_/=+-]+", part) else [])


def test_disclosing_words_are_marked_anywhere_in_the_document(spark):
    far = " ".join(f"{a}{b}" for a in ("ba", "co", "di") for b in ("lam", "nor", "pit", "rus")) + " "
    texts = [f"Mailto {far * 20} user{k}@example.org {far} mailto" for k in range(10)] + [far] * 3 + [f"{far} {k}" for k in range(100)] + ["mailto"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.added for r in sanitise.find_personal_data(docs).collect()}
    for k, text in enumerate(texts):
        marked = sorted((s.start, s.end) for s in got[k])
        assert marked == ([m.span() for m in re.finditer("(?i)mailto", text)] if k < 10 else [])


def test_rewriting_keeps_positions_and_joins_overlaps(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs).select("doc_id", "base", spans.blanked(F.col("text"), F.col("base")).alias("blank"),
                                                  spans.replaced(F.col("text"), F.col("base")).alias("clean"))
    for r in found.collect():
        text, blank, clean, at = TEXTS[r.doc_id], list(TEXTS[r.doc_id]), "", 0
        for s in sorted(r.base):
            blank[s.start : s.end] = " " * (s.end - s.start)
            if s.start >= at:
                clean += text[at : s.start] + f"[{s.kind}]"
            at = max(at, s.end)
        assert r.blank == "".join(blank) and r.clean == clean + text[at:]


def test_a_text_with_a_hundred_thousand_addresses(spark):
    n = 100_000
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.concat(
        F.lit("10.0."), i % 200, F.lit(".7"))), " and ").alias("text"))
    begun = time.monotonic()
    found = docs.select("text", sanitise.personal_spans(F.col("text")).alias("base"))
    r = found.select(F.size("base").alias("n"), F.length(spans.replaced(F.col("text"), F.col("base"))).alias("left")).first()
    assert (r.n, r.left) == (n, n * len("[ip] and ") - len(" and "))
    assert time.monotonic() - begun < 60
