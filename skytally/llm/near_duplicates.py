"""Near-duplicate documents with a forest of sorted MinHash signatures.

Every tree of the forest sorts all signatures by another rotation of their
values.  Similar documents share a long prefix in some tree and stand next to
each other there, so neighbours are the candidates.  How deep a shared prefix
has to be follows from how crowded that region is.  Links are confirmed on the
full shingle sets, and linked documents form groups.

Where more documents are alike than stand next to each other, such as the many
edited copies of one original, neighbours miss links.  Such crowds are compared
in full, block by block, as far as their documents are in different groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.common import gather, map_arrow, ranges, slices
from skytally.operators.sizing import sized_broadcast
from skytally.session import work_path

VALUES = 128  # of a signature
TREES = 24
STEP = 5  # values by which each tree's order starts later
DEPTH = 8  # values that a tree sorts by
NEIGHBOURS = 2
SURELY_LESS = 0.17  # four standard errors of the estimate below
ALIKE = 6  # values in a row that documents of a crowd share in some tree
BLOCK = 500_000  # shingles in a block of a crowd
SLICE = 500_000  # bytes of text that a worker takes apart at once; it needs some 25 times as much memory
DOCUMENTS_IN_FILE = 20_000  # that a file of an intermediate table covers, if that makes more files than there are cores
PER_DOCUMENT = 250  # shingles that a document counts for besides its own; so short texts make no huge block

_random = np.random.default_rng(20240229)
_MULTIPLIERS = _random.integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _MIX_1, _MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, kept between calls."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            _powers[k] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)
    return _powers


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z in lower case, and where each text's words start."""
    content = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", np.uint8)
    space = _SPACE[content]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    power, inverse = _powers_to(len(content))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((content + np.uint64(1)) * power[: len(content)], dtype=np.uint64)])
    hashes = _mix((sums[end] - sums[begin]) * inverse[begin])
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(begin, offsets)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of ``width`` neighbouring words of each text.

    A text with fewer words has one shingle of all its words; without words it has none.
    """
    words, starts = word_hashes([(t or "").encode("utf-8", "replace") for t in texts])
    joined = words
    for k in range(1, width):
        joined = _mix(joined[: len(words) - k] * _BASE + words[k:]) if len(words) > k else joined[:0]
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(joined[a : b - width + 1]))
        else:
            whole = words[a : min(a + 1, b)]
            for k in range(a + 1, b):
                whole = _mix(whole * _BASE + words[k : k + 1])
            out.append(whole)
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``VALUES`` 16-bit MinHash values per non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), VALUES), np.uint16)
    for k, m in enumerate(_MULTIPLIERS):
        out[:, k] = _mix(np.minimum.reduceat(flat * m, starts)) >> np.uint64(48)
    return out


def _text_slices(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple[int, list[list[str | None]]]]:
    """First row and texts of each slice of the rows; one slice at a time is held as strings."""
    sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    for a, b in ranges(sizes.tolist(), SLICE):
        yield a, [batch.column(c).slice(a, b - a).to_pylist() for c in columns]


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, (texts,) in _text_slices(batch, "text"):
                sets = shingle_sets(texts, width)
                full = [k for k, s in enumerate(sets) if len(s)]
                values: list[bytes | None] = [None] * len(sets)
                if full:
                    for k, row in zip(full, signatures([sets[k] for k in full])):
                        values[k] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                     pa.array(values, pa.binary())],
                    ["doc_id", "n_shingles", "content", "signature"])

    return run


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tree: the values it sorts by, and two bits of every value for an estimate."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(n, VALUES)
        bits = np.unpackbits((values & 3).astype(np.uint8)[:, :, None], axis=2, count=2, bitorder="little").reshape(n, -1)
        packed = pa.array([x.tobytes() for x in np.packbits(bits, axis=1)], pa.binary())
        for tree in range(TREES):
            order = (tree * STEP + np.arange(DEPTH)) % VALUES
            keys = values[:, order].astype(">u2")
            yield pa.RecordBatch.from_arrays(
                [pa.array([bytes([tree]) + k.tobytes() for k in keys], pa.binary()), batch.column("node"), packed],
                ["key", "node", "bits"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tree: a hash of the first ``ALIKE`` values it sorts by."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(n, VALUES).astype(np.uint64)
        for tree in range(TREES):
            run = np.full(n, tree, np.uint64)
            for k in range(ALIKE):
                run = _mix(run * _BASE + values[:, (tree * STEP + k) % VALUES] + np.uint64(1))
            yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), batch.column("node")], ["run", "node"])


def _neighbours(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = (np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(batch.num_rows, -1),
                    batch.column("node").to_numpy(),
                    np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint64).reshape(batch.num_rows, -1))
            key, node, bits = rows if last is None else (np.concatenate([a, b]) for a, b in zip(last, rows))
            fresh = len(node) - batch.num_rows
            for gap in range(1, NEIGHBOURS + 1):
                b = np.arange(max(fresh, gap), len(node))
                b = b[(key[b, :3] == key[b - gap, :3]).all(1)]  # the same tree and first value
                differ = bits[b] ^ bits[b - gap]
                differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
                likeness = 1 - np.bitwise_count(differ).sum(1) / VALUES / 0.75
                near = (likeness >= least) & (node[b] != node[b - gap])
                b, likeness = b[near], likeness[near]
                yield pa.RecordBatch.from_pydict({"a": np.minimum(node[b], node[b - gap]), "b": np.maximum(node[b], node[b - gap]), "likeness": likeness})
            last = tuple(x[-NEIGHBOURS:] for x in (key, node, bits))

    return run


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for begin, texts in _text_slices(batch, "text_a", "text_b"):
                left, right = (shingle_sets(t, width) for t in texts)
                for k, (x, y) in enumerate(zip(left, right), begin):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * both >= percent * (len(x) + len(y) - both):
                        kept.append(k)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    return run


def _links_between(width: int, percent: int):
    """Links that join the groups (``root``) of two blocks of a crowd; enough of them to connect what is linked."""
    def run(block: pa.Table) -> pa.Table:
        texts, roots = block.column("text").to_pylist(), block.column("root").to_pylist()
        sets = [s for a, b in slices(texts, SLICE) for s in shingle_sets(texts[a:b], width)]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        _, shingle, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(shingle, kind="stable")
        holders = np.repeat(np.arange(len(sets)), sizes)[order]  # of each shingle, one after the other
        first = np.concatenate([[0], np.cumsum(found)])
        _, group = np.unique(np.asarray(roots, np.int64), return_inverse=True)
        links = []
        for k in range(len(sets)):
            own = shingle[starts[k] : starts[k + 1]]
            own = own[found[own] > 1]
            both = np.bincount(gather(holders, first, own, np.array([len(own)]))[0], minlength=len(sets))
            alike = (100 * both >= percent * (sizes + sizes[k] - both)) & (both > 0) & (group != group[k])
            for other in np.flatnonzero(alike).tolist():
                if group[other] != group[k]:
                    links.append(sorted((roots[k], roots[other])))
                    group[group == group[other]] = group[k]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _written(df: DataFrame, label: str, documents: int | None = None) -> DataFrame:
    """Write a step's result to the shared folder and go on from the files.

    If its rows are in proportion to a number of ``documents``, so are its
    files.  One for each shuffle partition would be thousands of tiny files
    over all steps, and on some file systems an executor starts a process for each.
    """
    if documents is not None:
        df = df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, documents // DOCUMENTS_IN_FILE))
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame, documents: int) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for links ``a`` < ``b``.

    Links are rewired to ever smaller neighbours until every component is a
    star around its smallest node.  The minimum of a node's neighbours is
    aggregated, never gathered, so a node may have any number of links.  The
    links lie between some of so many ``documents``.
    """
    before, edges = None, _written(links.select("a", "b").distinct(), "links", documents)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b")
        wide = wide.where("a < b").distinct()
        least = wide.groupBy("b").agg(F.min("a").alias("m"))
        narrow = wide.join(least, "b").select("a", "b", "m")
        edges = _written(narrow.select(F.col("m").alias("a"), "b").union(narrow.select(F.col("m").alias("a"), F.col("a").alias("b")))
                         .where("a < b").distinct(), "links", documents)
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = state


def _crowd_links(docs: DataFrame, nodes: DataFrame, groups: DataFrame, width: int, percent: int, documents: int) -> DataFrame:
    """Links between ``groups`` (``node``, ``root``) within crowds: runs of more documents than neighbours reach."""
    runs = _written(map_arrow(nodes.select("node", "signature"), _runs, "run long, node long"), "runs")
    crowded = runs.groupBy("run").agg(F.min("node").alias("a"), F.count("*").alias("n")).where(F.col("n") > NEIGHBOURS + 1)
    members = runs.join(sized_broadcast(crowded.select("run", "a")), "run").select("a", F.col("node").alias("b")).where("a < b")
    crowds = connected(members, documents).withColumnRenamed("root", "crowd")
    crowds = crowds.union(crowds.select("crowd", "crowd").distinct())
    crowds = _written(crowds.join(groups, "node").join(nodes.select("node", "n_shingles"), "node"), "crowds", documents)
    open_crowds = crowds.groupBy("crowd").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                              F.ceil(F.sum(F.col("n_shingles") + PER_DOCUMENT) / BLOCK).cast("int").alias("blocks"))
    open_crowds = open_crowds.where("low < high").select("crowd", "blocks")
    members = crowds.join(sized_broadcast(open_crowds), "crowd")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    members = members.select("crowd", "node", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = _written(members.select("crowd", "node", "root", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")), "crowd-blocks")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = texts.join(sized_broadcast(members), "node").groupBy("crowd", "x", "y")
    return blocks.applyInArrow(_links_between(width, percent), "a long, b long")


def group_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (whether it is this document) for
    every row.  Null, empty and blank texts have no shingles and stand alone.
    Repeated rows each keep their row, in one group.  A row without ``doc_id``
    is described, kept, and in no group.
    """
    rows = _written(map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), _describe(width),
                              "doc_id long, n_shingles long, content binary, signature binary"), "signatures")
    documents = rows.count()
    # equal sets are one node, named by its smallest document
    nodes = _written(rows.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content")
                     .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")), "nodes", documents)
    planted = map_arrow(nodes.select("node", "signature"), _plant, "key binary, node long, bits binary")
    forest = planted.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    pairs = _written(map_arrow(forest, _neighbours(percent / 100 - SURELY_LESS), "a long, b long, likeness double")
                     .groupBy("a", "b").agg(F.max("likeness").alias("likeness")), "candidates", documents)

    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(sized_broadcast(named), "doc_id", "left_semi")
    texts = _written(texts, "candidate-texts")

    def confirmed(some: DataFrame) -> DataFrame:
        for k in "ab":
            some = some.join(texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")), k)
        return _written(map_arrow(some.select("a", "b", F.coalesce("text_a", F.lit("")).alias("text_a"),
                                              F.coalesce("text_b", F.lit("")).alias("text_b")),
                                  _confirm(width, percent), "a long, b long").distinct(), "confirmed", documents)

    # a few pairs of each node join nearly every group; then only pairs between groups are left to confirm
    ends = pairs.withColumn("node", F.explode(F.array("a", "b")))
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("likeness"), "a", "b"))
    any_of = F.row_number().over(Window.partitionBy("node").orderBy(F.col("likeness") < percent / 100 + 0.03, F.xxhash64("a", "b")))
    first = ends.withColumns({"best": best, "any_of": any_of}).where("best <= 2 OR any_of <= 2").select("a", "b").distinct()
    groups = connected(confirmed(first), documents)

    def root(column: str) -> DataFrame:
        return groups.select(F.col("node").alias(column), F.col("root").alias(f"root_{column}"))

    rest = pairs.join(root("a"), "a", "left").join(root("b"), "b", "left")
    rest = rest.withColumns({f"root_{k}": F.coalesce(f"root_{k}", k) for k in "ab"}).where("root_a <> root_b")
    rest = _written(rest.select("a", "b", "root_a", "root_b").join(first, ["a", "b"], "left_anti"), "open-pairs", documents)
    more = confirmed(rest.select("a", "b")).join(rest, ["a", "b"])
    more = connected(more.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")), documents)

    groups = nodes.select("content", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = groups.join(more.select(F.col("node").alias("root"), F.col("root").alias("last")), "root", "left")
    groups = _written(groups.select("content", "node", F.coalesce("last", "root").alias("root")), "groups", documents)

    joined = connected(_crowd_links(docs, nodes, groups.select("node", "root"), width, percent, documents), documents)
    groups = groups.join(joined.select(F.col("node").alias("root"), F.col("root").alias("last")), "root", "left")
    groups = groups.select("content", F.coalesce("last", "root").alias("component"))
    out = rows.select("doc_id", "n_shingles", "content").join(groups, "content", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
