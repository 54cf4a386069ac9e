"""Passages that an earlier document already has, removed byte by byte.

Every string of ``length`` bytes belongs to the smallest hash of the short
strings inside it.  Equal strings have equal smallest hashes, so a string whose
smallest hash stands in one document alone is unique.  Neighbouring strings
with one smallest hash form a run, and copies of a passage fall into the same
runs: one row stands for all strings of a run.  Where runs with one smallest
hash differ, the first copy of each goes with its bytes to a common bucket, and
its strings are compared with those of the others there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.common import map_arrow, slices
from skytally.operators.sizing import sized_broadcast
from skytally.session import work_path

SHORT = 20
CROWD = 20_000  # differing runs with one smallest hash (up to a million strings, about 100 MB of a task); more are dealt out string by string
BITS = 28  # the bitmap of shared hashes has 2 ** BITS bits (32 MB), however many there are
BROADCAST = 64_000_000  # bytes of a lookup table; a larger one is shuffled
BUCKET = 5_000  # runs that are compared in one place, on average
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _string_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on, by doubling."""
    done, out, offset = 0, None, 0
    power = (content.astype(np.uint64) + np.uint64(1)) * _MIX
    power ^= power >> np.uint64(29)
    n, size = len(content) - length + 1, 1
    while done < length:
        if length & size:
            part = power[offset : offset + n]
            out = part.copy() if out is None else (out * _BASE + part) ^ (out >> np.uint64(31))
            done, offset = done + size, offset + size
        if done < length:
            left, right = power[:-size], power[size:]
            power = (left * _BASE + right) * _MIX
            power ^= power >> np.uint64(32)
            size *= 2
    return out * _MIX


def _least_inside(short: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        short = np.minimum(short[:-size], short[size:])
        size *= 2
    rest = width - size
    return np.minimum(short[:-rest], short[rest:]) if rest else short


def _least(content: np.ndarray, length: int) -> np.ndarray:
    """The smallest inner hash of every string of ``length`` bytes."""
    return _least_inside(_string_hashes(content, SHORT), length - SHORT + 1).view(np.int64)


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def _inner(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                found = [np.unique(_least(c, length)) for c in map(_bytes, texts[a:b]) if len(c) >= length]
                if found:
                    keys, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"key": _key(keys), "n": n.astype(np.int64)})

    return run


def _key(least: np.ndarray) -> np.ndarray:
    """48 bits of a hash, enough to tell which may be shared."""
    return (least.view(np.uint64) >> np.uint64(16)).view(np.int64)


def _bitmap(shared: DataFrame):
    """A bit for each ``key``, sent to all tasks; its collisions let a few runs through that no other document has."""
    slot = F.col("key") % 2**BITS
    words = shared.select(F.shiftright(slot, 6).alias("at"), F.expr("shiftleft(1L, int(key & 63))").alias("bit"))
    found = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()  # 2 ** (BITS - 6) rows at most
    bitmap = np.zeros(2 ** (BITS - 6), np.int64)
    bitmap[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return shared.sparkSession.sparkContext.broadcast(bitmap)


def _runs_of(content: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring strings with one smallest hash: that hash, a hash of the run's bytes, its start and its strings.

    A run has at most ``length`` strings, so its first and its last string
    together hold all of its bytes and name it.
    """
    whole, least = _string_hashes(content, length), _least(content, length)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    counts = np.diff(starts, append=len(least))
    pieces = -(-counts // length)
    offset = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
    counts = np.minimum(np.repeat(counts, pieces) - offset, length)
    starts = np.repeat(starts, pieces) + offset
    name = (whole[starts] * _BASE + whole[starts + counts - 1] + counts.astype(np.uint64)) * _MIX
    return least[starts], (name ^ (name >> np.uint64(32))).view(np.int64), starts.astype(np.int32), counts.astype(np.int32)


def _runs(length: int, shared):
    """The runs of each text whose smallest hash ``shared`` has."""
    def found_in(content: np.ndarray) -> list[np.ndarray]:
        columns = _runs_of(content, length)
        slot = _key(columns[0]) % 2**BITS
        may = (shared.value[slot >> 6] >> (slot & 63)) & 1 == 1
        return [c[may] for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, bodies, texts = (batch.column(c).to_pylist() for c in ("doc_id", "body", "text"))
            for a, b in slices(texts):
                found = [(np.full(len(r[0]), name), np.full(len(r[0]), body), *r)
                         for name, body, c in zip(names[a:b], bodies[a:b], map(_bytes, texts[a:b])) if len(c) >= length
                         for r in [found_in(c)]]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["doc_id", "body", "least", "run", "start", "n"])

    return run


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each list of a column as an array; a null list is empty."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))


def _passages(length: int):
    """The runs in ``runs`` (start * (length + 1) + number of strings) with their bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("runs")
            lists = [_lists(pa.ListArray.from_arrays(found.offsets, found.values.field(k))) for k in ("least", "run")]
            for name, body, text, least, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "body", "text")), *lists):
                starts, counts = np.divmod(runs, length + 1)
                content = text.encode("utf-8", "replace")
                parts = [content[a:b] for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(runs), name)), pa.array(np.full(len(runs), body)), pa.array(least),
                     pa.array(starts.astype(np.int32)), pa.array(parts, pa.binary())], ["doc_id", "body", "least", "start", "passage"])

    return run


def _strings_of(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where every string of joined passages starts, and in which passage it lies."""
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    skipped = np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts)
    return np.arange(len(owner)) + skipped[owner], owner


def _strings(length: int):
    """One row for each string of the passages, for those that too many share to compare in one place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                passages = batch.column("passage").to_pylist()
                content = np.frombuffer(b"".join(passages), np.uint8)
                at, owner = _strings_of(np.fromiter(map(len, passages), np.int64, len(passages)), length)
                first = np.concatenate([[0], np.cumsum([len(p) for p in passages])])
                start = batch.column("start").to_numpy()[owner] + at - first[owner]
                names = [batch.column(c).to_numpy()[owner] for c in ("doc_id", "body", "least")]
                yield pa.RecordBatch.from_arrays([*map(pa.array, names), pa.array(start.astype(np.int32)),
                                                  pa.array(_string_hashes(content, length)[at].view(np.int64))],
                                                 ["doc_id", "body", "least", "start", "string"])

    return run


def seen_before(content: np.ndarray, at: np.ndarray, document: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings starting ``at`` also start in a smaller ``document``, judged on their bytes."""
    hashes = _string_hashes(content, length)[at]
    window = np.lib.stride_tricks.sliding_window_view(content, length)
    found = np.zeros(len(at), bool)
    left = np.arange(len(at))
    while len(left):
        left = left[np.lexsort((document[left], hashes[left]))]
        new = np.concatenate([[True], hashes[left[1:]] != hashes[left[:-1]]])
        head = left[np.flatnonzero(new)[np.cumsum(new) - 1]]  # the first document's string with this hash
        left, head = left[~new], head[~new]
        same = np.concatenate([np.zeros(0, bool), *((window[at[left[k : k + 100_000]]] == window[at[head[k : k + 100_000]]]).all(1)
                                                    for k in range(0, len(left), 100_000))])
        found[left[same]] = document[left[same]] > document[head[same]]
        left = left[~same]  # another string with the same hash
    return found


def _compare(length: int):
    """The spans of a bucket's passages that a smaller ``doc_id`` in the bucket has too."""
    def run(bucket: pa.Table) -> pa.Table:
        passages = bucket.column("passage").to_pylist()
        sizes = np.fromiter(map(len, passages), np.int64, len(passages))
        at, owner = _strings_of(sizes, length)
        names, bodies, starts = (bucket.column(c).to_numpy() for c in ("doc_id", "body", "start"))
        found = seen_before(np.frombuffer(b"".join(passages), np.uint8), at, names[owner], length)
        at, owner = at[found], owner[found]
        begins = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(owner) != 0)])[: len(at)]
        ends = np.roll(begins, -1)
        place = starts[owner] + at - (np.cumsum(sizes) - sizes)[owner]
        return pa.table({"doc_id": names[owner[begins]], "body": bodies[owner[begins]], "start": place[begins].astype(np.int32),
                         "end": (place[ends] + length).astype(np.int32)})

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of each text without overlaps and touching ends."""
    for batch in batches:
        merged: tuple[list, list] = [], []
        for starts, ends in zip(*(_lists(batch.column(c)) for c in ("starts", "ends"))):
            order = np.argsort(starts)
            starts, reach = starts[order], np.maximum.accumulate(ends[order])
            new = np.concatenate([[True], starts[1:] > reach[:-1]])
            merged[0].append(starts[new])
            merged[1].append(reach[np.roll(new, -1)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("body"), *(pa.array(m, pa.list_(pa.int32())) for m in merged)],
                                         ["doc_id", "body", "starts", "ends"])


def _cut(length: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            spans = zip(_lists(batch.column("starts")), _lists(batch.column("ends")))
            for text, copy, (starts, ends) in zip(batch.column("text"), batch.column("copy").to_pylist(), spans):
                content = _bytes(text.as_py())
                edges = np.zeros(len(content) + 1, np.int64)
                if copy and len(content) >= length:
                    edges[0], edges[-1] = 1, -1
                else:
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, ends, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = content[~gone].tobytes()
                row = {"n_bytes": len(content), "n_removed": int(gone.sum()),
                       "n_spans": int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                       "kept_sha256": hashlib.sha256(kept).hexdigest()}
                rows.append(row | ({"kept": kept} if with_text else {}))
            if rows:
                made = pa.RecordBatch.from_pylist(rows)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made.columns], ["doc_id", *made.schema.names])

    return run


def remove_repeats(docs: DataFrame, length: int = 50, with_text: bool = True) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which a smaller ``doc_id`` has too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256`` and, if asked for, the ``kept`` bytes, for every row.
    Strings are judged on the texts as they came.  A null text is empty; a row
    without ``doc_id`` neither loses anything nor takes from others; rows that
    repeat a ``doc_id`` don't count as each other's predecessors.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, label: str) -> DataFrame:
        path = work_path(spark, label)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"))
    # the first of equal texts stands for all of them; the others go as a whole
    copies = docs.where("doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = written(copies.where("first < last").select("content", "first"), "copies")
    docs = docs.join(sized_broadcast(copies), "content", "left").select(
        "doc_id", "text", F.coalesce("first", "doc_id").alias("first"))
    single = docs.where("doc_id = first").select("doc_id", F.xxhash64("text").alias("body"), "text")  # an id may have several texts

    shared = map_arrow(single.select("text"), _inner(length), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    shared = _bitmap(shared.where("n > 1"))
    runs = written(map_arrow(single, _runs(length, shared), "doc_id long, body long, least long, run long, start int, n int"), "shared-runs")

    # Where a run comes again, all of its strings do.  Runs that differ may share some strings;
    # the first copy of each is compared with the others byte by byte.
    known = written(runs.groupBy("least", "run").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")), "known-runs")
    mixed = known.groupBy("least").count().where("count > 1").select("least", (F.col("count") > CROWD).alias("crowd"))
    known = known.join(sized_broadcast(written(mixed, "mixed-runs"), BROADCAST), "least", "left").where("earliest < latest OR crowd IS NOT NULL")
    known = known.select("least", "run", "earliest", "crowd")
    found = runs.join(known.hint("merge"), ["least", "run"])  # both grow with the texts
    found = found.where("doc_id > earliest OR crowd IS NOT NULL")
    found = written(found.select("doc_id", "body", "least", "start", "n", "crowd", (F.col("doc_id") > F.col("earliest")).alias("again")), "found-runs")
    again = found.where("again").select("doc_id", "body", "start", (F.col("start") + F.col("n") + (length - 1)).alias("end"))
    first = found.where("NOT again").select("doc_id", "body", "crowd", "least", (F.col("start").cast("long") * (length + 1) + F.col("n")).alias("run"))

    def passages(crowd: bool) -> DataFrame:
        some = first.where(F.col("crowd") == crowd)
        small = some.count() * 32 <= 2 * BROADCAST  # the lists below hold these rows, packed into 16 bytes each
        some = some.groupBy("doc_id", "body").agg(F.collect_list(F.struct("least", "run")).alias("runs"))
        parts = single.join(F.broadcast(some) if small else some, ["doc_id", "body"])
        return map_arrow(parts.select("doc_id", "body", "text", "runs"), _passages(length), "doc_id long, body long, least long, start int, passage binary")

    buckets = first.where("NOT crowd").count() // BUCKET + 1
    bucket = F.pmod(F.xxhash64("least"), F.lit(buckets)).alias("bucket")
    apart = passages(False).select("doc_id", "body", "start", "passage", bucket).groupBy("bucket")
    apart = apart.applyInArrow(_compare(length), "doc_id long, body long, start int, end int")

    # where a crowd of runs differ, their strings are dealt out one by one
    strings = written(map_arrow(passages(True), _strings(length), "doc_id long, body long, least long, start int, string long"), "strings")
    earliest = strings.groupBy("least", "string").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    earliest = earliest.where("earliest < latest").select("least", "string", "earliest")
    crowded = strings.join(sized_broadcast(earliest), ["least", "string"]).where("doc_id > earliest")
    apart = apart.union(crowded.select("doc_id", "body", "start", (F.col("start") + length).alias("end")))

    spans = again.union(apart).groupBy("doc_id", "body").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    spans = sized_broadcast(written(map_arrow(spans, _merge, spans.schema), "spans"))
    none = F.lit(None).cast("array<int>")
    rows = single.join(spans, ["doc_id", "body"], "left").select("doc_id", "text", F.lit(False).alias("copy"), "starts", "ends")
    others = docs.where(~F.coalesce(F.col("doc_id") == F.col("first"), F.lit(False)))
    rows = rows.union(others.select("doc_id", "text", F.col("doc_id").isNotNull(), none, none))
    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return map_arrow(rows, _cut(length, with_text), kinds)
