"""Finding near copies: a Jaccard join on word n-grams by chosen paths.

Every document becomes its set of word n-grams, and a sketch of minimum hashes
of the set. A minimum hash is a randomly sampled member of the set, and two sets
share one with a probability equal to their similarity. A run splits the sets by
one sampled member; buckets that are still crowded are split again by another,
chosen by the path so far. Small buckets are compared sketch by sketch. Runs are
repeated until the chance to miss a pair at the threshold is below a target.

What the runs connect are candidates: in each connected group all pairs are then
compared exactly, on whole n-gram sets, in blocks, so that a group may be of any
size. Only counts of links and one link per document and block leave a task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import small_batches, stored, texts
from ledgerlens.llm.components import components

#: Minimum hashes in a sketch.
SKETCH = 64

#: Times a crowded bucket is split, and sets from which it is crowded.
DEPTH, CROWDED = 4, 500

#: Sets of a block in the exact comparison, and sketches in a task, about.
BLOCK, COMPARED = 1_000, 50_000

#: Chance to find a pair right at the threshold in buckets split ``DEPTH`` times.
RECALL = 0.995

FACTOR, MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MIX)
    return values ^ (values >> np.uint64(29))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    inverse = pow(FACTOR, -1, 2**64)
    up, down = (np.full(count, f, np.uint64) for f in (FACTOR, inverse))
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, in lower case; words end at white space."""
    data = np.frombuffer(" ".join(text.lower().split()).encode() + b" ", np.uint8)
    if len(data) == 1:
        return np.zeros(0, np.uint64)
    up, down = _powers(len(data))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_mix(data.astype(np.uint64) + np.uint64(1)) * up, dtype=np.uint64)])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    return _mix((total[ends] - total[starts]) * down[starts])


def ngrams(text: str, n: int) -> np.ndarray:
    """The distinct hashes of the text's runs of ``n`` words, sorted. A shorter
    text has one run, of all its words; a text without words has none."""
    words = word_hashes(text)
    n = min(n, len(words))
    if not n:
        return words
    runs = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        runs = runs * np.uint64(FACTOR) + words[i:len(words) - n + 1 + i]
    return np.unique(_mix(runs))


def sketch(grams: np.ndarray) -> np.ndarray:
    """The least hash of the set under each of ``SKETCH`` hash functions."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    seeds = _mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(FACTOR)) | np.uint64(1)
    for start in range(0, len(grams), 1024):
        part = grams[start:start + 1024]
        least = np.minimum(least, ((part ^ (part >> np.uint64(31))) * seeds[:, None]).min(axis=1))
    return (_mix(least) >> np.uint64(32)).astype(np.uint32)


def paths(sketches: np.ndarray, runs: int) -> np.ndarray:
    """For each sketch, run and depth, the bucket that its path leads to."""
    rows = np.arange(len(sketches))[:, None]
    path = np.broadcast_to(_mix(np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(MIX)), (len(sketches), runs))
    steps = []
    for _ in range(DEPTH):
        chosen = sketches[rows, (path % np.uint64(SKETCH)).astype(np.int64)]
        path = _mix(path * np.uint64(FACTOR) + chosen + np.uint64(1))
        steps.append(path)
    return np.stack(steps, axis=2).view(np.int64)


def expected_recall(threshold: float, runs: int) -> float:
    """Chance that some run keeps a pair right at the threshold together. All runs
    draw from one sketch, so it is the mean over the counts of equal hashes there."""
    missed = (math.comb(SKETCH, equal) * threshold**equal * (1 - threshold)**(SKETCH - equal) * (1 - (equal / SKETCH)**DEPTH)**runs
              for equal in range(SKETCH + 1))
    return 1 - sum(missed)


def runs_for(threshold: float, recall: float = RECALL) -> int:
    """The least number of runs that reaches ``recall``."""
    if (1 - threshold)**SKETCH >= 1 - recall:
        raise ValueError(f"sketches of {SKETCH} hashes are too small for a threshold of {threshold}")
    return next(runs for runs in itertools.count(1) if expected_recall(threshold, runs) >= recall)


def _candidates(buckets: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)``: sets linked to the smallest similar one of their bucket.
    ``buckets`` has rows ``(bucket, doc_id)`` with at most ``CROWDED`` a bucket."""
    # A sketch's share of equal hashes strays this far from the similarity only
    # once in some ten thousand pairs.
    needed = SKETCH * threshold - 4 * math.sqrt(SKETCH * threshold * (1 - threshold))

    def compare(table: pa.Table) -> pa.Table:
        bucket, ids = (table.column(c).to_numpy() for c in ("bucket", "doc_id"))
        hashes = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint32).reshape(len(ids), SKETCH)
        order = np.lexsort((ids, bucket))
        starts = np.flatnonzero(np.diff(bucket[order], prepend=~bucket[order[:1]]))
        sizes = np.diff(starts, append=len(order))
        links = []
        pairs = starts[sizes == 2]
        a, b = order[pairs + 1], order[pairs]
        similar = (hashes[a] == hashes[b]).sum(axis=1) >= needed
        links.append((ids[a][similar], ids[b][similar]))
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = order[start:start + size]
            equal = np.zeros((size, size), np.int32)
            for column in hashes[own].T:
                equal += column[:, None] == column
            links.append((ids[own], _least_reached(equal >= needed, ids[own], ids[own])[0]))
        a, b = (np.concatenate(x) for x in zip(*links))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    parts = 1 + buckets.count() // COMPARED
    return (buckets.join(sketches, "doc_id").withColumn("part", F.pmod("bucket", F.lit(parts)))
            .select("part", "bucket", "doc_id", "sketch").groupBy("part").applyInArrow(compare, "a long, b long").distinct())


def _least_reached(linked: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each of ``first`` and ``second`` reaches over links;
    ``linked`` tells which of ``first``, by row, are linked to which of ``second``."""
    row, column = np.nonzero(linked)
    first, second = first.copy(), second.copy()
    while (first[row] != second[column]).any():
        np.minimum.at(first, row, second[column])
        np.minimum.at(second, column, first[row])
    return first, second


def _common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each left set shares with each right set."""
    members = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    new = np.diff(members, prepend=~members[:1]) != 0
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        own = slice(*np.searchsorted(column, [start, start + width]))
        has = np.zeros((len(left) + len(right), width), np.float32)
        has[owner[own], column[own] - start] = 1
        common += has[:len(left)] @ has[len(left):].T
    return common


def _exact_links(sets: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``(doc_id, linked_to, links)``: how many sets of a block each set is similar
    to, and the smallest one that links lead to there. ``groups`` has ``(node,
    component)``, all of a component being compared with each other."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (groups.join(sizes, "component").withColumn("blocks", blocks)
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("node").alias("doc_id"), "component", "own",
                      F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")))
    # Small groups share a task's table, as far as they are dealt alike.
    parts = 1 + groups.count() // BLOCK
    task = F.when(F.col("right") == 0, F.pmod(F.xxhash64("component"), F.lit(parts))).otherwise(
        F.xxhash64("component", "left", "right"))

    def compare(table: pa.Table) -> pa.Table:
        ids, component, own, left, right = (table.column(c).to_numpy() for c in ("doc_id", "component", "own", "left", "right"))
        grams = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
        order = np.lexsort((ids, own, right, left, component))
        key = np.column_stack([component, left, right])[order]
        starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)]))
        found = []
        for rows in np.split(order, starts[1:]):
            one_block = left[rows[0]] == right[rows[0]]
            first = rows if one_block else rows[own[rows] == left[rows]]
            second = rows if one_block else rows[own[rows] == right[rows]]
            common = _common_counts([grams[i] for i in first], [grams[i] for i in second])
            size_first, size_second = (np.array([len(grams[i]) for i in r], np.float32) for r in (first, second))
            similar = common >= threshold * (size_first[:, None] + size_second - common) - 1e-3
            similar &= ids[first][:, None] != ids[second]
            least_first, least_second = _least_reached(similar, ids[first], ids[second])
            found.append((ids[first], least_first, similar.sum(axis=1)))
            if not one_block:
                found.append((ids[second], least_second, similar.sum(axis=0)))
        return pa.table([np.concatenate(x).astype(np.int64) for x in zip(*found)], ["doc_id", "linked_to", "links"])

    return (placed.join(sets, "doc_id").withColumn("task", task)
            .select("task", "doc_id", "component", "own", "left", "right", "grams")
            .groupBy("task").applyInArrow(compare, "doc_id long, linked_to long, links long"))


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, class_id, n_links, n_copies)`` for every document.

    Two texts are linked if their sets of ``n``-word runs have a Jaccard similarity
    of at least ``threshold``; ``class_id`` is the smallest ``doc_id`` that a chain
    of links leads to. ``n_links`` counts the different sets that the document's own
    is linked to, ``n_copies`` the documents with exactly its set, itself included.
    Words are compared in lower case. A text of fewer than ``n`` words is one run.
    Documents without words are in a class of their own.
    """
    runs = runs_for(threshold)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [ngrams(text, n) for text in batch.column("text").to_pylist()]
            sketches = np.stack([sketch(s) for s in sets])
            keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            buckets = paths(sketches, runs).reshape(len(sets), -1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(keys, pa.binary()),
                                   pa.array([s.tobytes() for s in sketches], pa.binary()),
                                   pa.array(list(buckets), pa.list_(pa.int64()))], ["doc_id", "set_key", "sketch", "paths"])

    rows = texts(docs)
    described = stored(rows.mapInArrow(describe, "doc_id long, set_key binary, sketch binary, paths array<long>"), "ngram-sketches")
    owners = stored(described.where("set_key is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("owner"), F.count("*").alias("n_copies")), "ngram-sets")
    first = described.join(owners.select(F.col("owner").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")

    # Buckets with one set hold no pair; crowded ones are split by the next step.
    run = F.explode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * DEPTH + 1, DEPTH)))
    placed = first.select("doc_id", run.alias("path")).withColumn("bucket", F.col("path")[0])
    for depth in range(1, DEPTH + 1):
        sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        placed = placed.join(sizes, "bucket")
        if depth < DEPTH:
            deeper = F.when(F.col("size") > CROWDED, F.col("path")[depth]).otherwise(F.col("bucket"))
            placed = placed.withColumn("bucket", deeper).drop("size")
        if depth in (1, DEPTH):
            placed = stored(placed, "ngram-buckets")
    crowded = placed.where(F.col("size") > CROWDED)
    whole = crowded.join(crowded.groupBy("bucket").agg(F.min("doc_id").alias("b")), "bucket").select(F.col("doc_id").alias("a"), "b")
    sketches = first.select("doc_id", "sketch")
    groups = components(_candidates(placed.where(F.col("size") <= CROWDED).select("bucket", "doc_id"), sketches, threshold).union(whole))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, limit=2 << 20):
            grams = [ngrams(text, n).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(grams, pa.binary())], ["doc_id", "grams"])

    sets = (rows.join(groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
            .mapInArrow(gather, "doc_id long, grams binary"))
    links = stored(_exact_links(sets, groups, threshold), "ngram-links")
    classes = components(links.where("links > 0").select(F.col("doc_id").alias("a"), F.col("linked_to").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    result = (owners.join(counts.withColumnRenamed("doc_id", "owner"), "owner", "left")
              .join(classes.withColumnRenamed("node", "owner"), "owner", "left")
              .select("set_key", F.coalesce("component", "owner").alias("class_id"),
                      F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "n_copies"))
    return described.select("doc_id", "set_key").join(result, "set_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"))
