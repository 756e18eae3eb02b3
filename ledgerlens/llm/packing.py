"""Packing token pieces into sequences of a fixed length by best fit.

Pieces are taken from the longest to the shortest, each going into the sequence
with the smallest gap that holds it. Pieces of one length are interchangeable,
and so are sequences with one gap, so a round places a whole length at once:
the table is reduced to counts by length, sorted lengths are matched with their
successors among the sorted gaps, pieces that would meet in one gap are told
apart by rank, and the gaps are updated for the next round. The counts are at
most as many as a sequence has tokens, whatever the table's size. Each piece
then finds its place from its rank among those of its length.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import load_bpe
from ledgerlens.llm.common import small_batches, stored, text_bytes, texts, tokenizer_file
from ledgerlens.session import releasing_shuffles

#: Rows that are ranked together, about.
RANKED_ROWS = 1_000_000


#: Text of one partition of ``pack_documents``, in bytes, about.
PARTITION_BYTES = 64 << 20


def token_pieces(docs: DataFrame, capacity: int = 2048, end_token: int = 0, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every document's tokens and the end
    token, cut into pieces of ``capacity``. Only the first piece may be shorter.
    ``ids`` are little-endian unsigned 32-bit integers; a null text is empty."""
    path = tokenizer_file(tokenizer)
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = bpe.encode(text) + end
                count = len(ids) // 4
                starts = [0, *range(count % capacity or capacity, count, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], count]))]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "piece", "start", "length", "ids"])

    return texts(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go that are numbered from the longest to the shortest.

    A row ``(number, length, each, sequence, offset)`` says: from this number on,
    ``each`` pieces at a time go into one sequence, the first into ``sequence``,
    there from ``offset`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {capacity: []}  # gap: runs of (first sequence, how many)
    is_open = np.zeros(capacity + 1, bool)
    plan, number, opened = [], 0, 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            gaps.setdefault(gap, []).append((first, count))
            is_open[gap] = True

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not is_open[length:].any():
                new = -(-left // (capacity // length))
                leave(capacity, opened, new)
                opened += new
            gap = length + int(is_open[length:].argmax())
            first, count = gaps[gap].pop()
            is_open[gap] = bool(gaps[gap])
            each = gap // length
            used = min(count, -(-left // each))
            placed = min(left, used * each)
            plan.append((number, length, each, first, capacity - gap))
            leave(gap, first + used, count - used)
            full, rest = divmod(placed, each)
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, int(rest > 0))
            number, left = number + placed, left - placed
    return np.array(plan, np.int64).reshape(-1, 5)


def _placing(by_length: dict[int, int], capacity: int) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from pieces' lengths, and their ranks among those of that length,
    to their sequences and offsets."""
    if by_length and not 1 <= min(by_length) <= max(by_length) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan = best_fit_plan(by_length, capacity)
    longer, total = np.zeros(capacity + 1, np.int64), 0
    for length in sorted(by_length, reverse=True):
        longer[length], total = total, total + by_length[length]

    def place(length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number = longer[length] + rank
        start, _, each, sequence, offset = plan[np.searchsorted(plan[:, 0], number, side="right") - 1].T
        nth, within = np.divmod(number - start, each)
        return sequence + nth, offset + within * length

    return place


def _totals(counts: DataFrame) -> dict[int, int]:
    return {r.length: r.total for r in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}


def pack(pieces: DataFrame, capacity: int = 2048, ranked_rows: int = RANKED_ROWS) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset``.

    ``pieces`` needs the columns ``doc_id``, ``piece`` and ``length``, of 1 to
    ``capacity``; others are kept. A sequence is filled from offset 0 without gaps.
    """
    pieces = stored(pieces, "pieces")
    groups = 1 + pieces.count() // ranked_rows
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    # A frequent length is ranked in groups; their counts say where each begins.
    counts = grouped.groupBy("length", "rank_group").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("rank_group")) - F.col("count")
    counts = stored(counts.withColumn("before", before), "piece-counts")
    find = _placing(_totals(counts), capacity)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = find(batch.column("length").to_numpy(), batch.column("place").to_numpy())
                yield pa.record_batch([*(batch.column(c) for c in names), *map(pa.array, found)], [*names, "sequence_id", "offset"])

    names = pieces.columns
    in_group = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")) - 1
    ranked = (grouped.withColumn("in_group", in_group).join(counts.select("length", "rank_group", "before"), ["length", "rank_group"])
              .select(*names, (F.col("before") + F.col("in_group")).cast("long").alias("place")))
    schema = functools.reduce(lambda s, name: s.add(name, "long"), ("sequence_id", "offset"), pieces.select(*names).schema)
    return ranked.mapInArrow(place, schema)


def _ranked(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with their ``part``, a number of their partition, and their ``rank``
    there among those of the same length."""
    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            ranks = np.empty(len(length), np.int64)
            ranks[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            ranks += seen[length]
            seen += counts
            yield pa.record_batch([*batch.columns, pa.array(ranks)], [*batch.schema.names, "rank"])

    return pieces.mapInArrow(rank, pieces.select("*").schema.add("rank", "long")).withColumn("part", F.spark_partition_id())


def pack_documents(docs: DataFrame, capacity: int = 2048, partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """``pack(token_pieces(docs))`` for tokens that take much room.

    Documents are sorted before they are encoded, so each piece's rank follows from
    its place in its partition and the counts of those before. Tokens stay where they
    are.
    """
    parts = max(3 * docs.sparkSession.sparkContext.defaultParallelism, -(-text_bytes(docs) // partition_bytes))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    with releasing_shuffles(docs.sparkSession):
        pieces = stored(_ranked(token_pieces(ordered, capacity), capacity), "pieces")
    counts = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    counts = stored(counts.withColumn("before", before), "piece-counts")
    find = _placing(_totals(counts), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), find(length.to_numpy(), rank.to_numpy()))))

    ranked = pieces.join(F.broadcast(counts.select("length", "part", "before")), ["length", "part"])
    return ranked.withColumn("place", place("length", F.col("before") + F.col("rank"))).select(
        "doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
