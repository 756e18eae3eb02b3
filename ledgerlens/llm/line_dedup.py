"""Dropping lines that many documents share.

How many documents hold a line is kept in levelled runs: tables of line hashes
and counts, each sorted by hash. A new batch of documents is anti-joined with
the lines already known to be too common, which need no more counting, and the
rest becomes a run of its own. When a level is full, its runs are merged into
one on the next, so few runs exist however many batches came.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import small_batches, stored, texts

#: ASCII white space that is stripped from both ends of a line.
LINE_SPACE = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """The line as it is compared: stripped, with A-Z in lower case."""
    return line.strip(LINE_SPACE).lower()


def line_hash(key: bytes) -> bytes:
    return xxhash.xxh3_128_digest(key)


class LineRuns:
    """Document counts of lines, in levelled sorted runs.

    ``common_at`` is the number of documents from which a line is too common,
    ``fanout`` the number of runs that a level holds before they are merged.
    """

    def __init__(self, common_at: int, fanout: int = 4):
        self.common_at = common_at
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def _counts(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return self._merged(runs) if runs else None

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return functools.reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("documents").alias("documents"))

    @staticmethod
    def _sorted(counts: DataFrame) -> DataFrame:
        return stored(counts.repartitionByRange("line").sortWithinPartitions("line"), "line-run")

    def add(self, lines: DataFrame) -> None:
        """Add a batch with one ``line`` hash per document and distinct line."""
        known = self.common()
        if known is not None:
            lines = lines.join(known, "line", "left_anti")
        run, level = self._sorted(lines.groupBy("line").agg(F.count("*").alias("documents"))), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run = self._sorted(self._merged(self.levels[level]))
            self.levels[level] = []
            level += 1

    def common(self) -> DataFrame | None:
        """``line`` hashes found in at least ``common_at`` documents so far."""
        counts = self._counts()
        return None if counts is None else counts.where(F.col("documents") >= self.common_at).select("line")


def _hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        hashes = [[line_hash(key) for key in {line_key(line) for line in text.encode().split(b"\n")} if key]
                  for text in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("doc_id"), pa.array(hashes, pa.list_(pa.binary()))], ["doc_id", "lines"])


def _drop_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        totals, dropped, kept = [], [], []
        for text, common in zip(batch.column("text").to_pylist(), batch.column("common").to_pylist()):
            lines = text.encode().split(b"\n")
            common = set(common or ())
            stay = [x for x in lines if not (common and (key := line_key(x)) and line_hash(key) in common)]
            totals.append(len(lines))
            dropped.append(len(lines) - len(stay))
            kept.append(b"\n".join(stay).decode())
        yield pa.record_batch([batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()),
                               pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])


def drop_common_lines(docs: DataFrame, common_at: int = 10, batches: int = 4) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, text)`` with every line removed that at
    least ``common_at`` documents hold, from all of them.

    Lines end at ``\\n``; lines of white space always stay. A null text is one
    empty line. The documents are counted in ``batches`` batches, dealt by id.
    """
    rows = texts(docs)
    hashed = stored(rows.mapInArrow(_hash_lines, "doc_id long, lines array<binary>")
                    .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")),
                    "document-lines", partition_by="batch")
    runs = LineRuns(common_at)
    for batch in range(batches):
        runs.add(hashed.where(F.col("batch") == batch).select(F.explode("lines").alias("line")))
    common = stored(runs.common(), "common-lines")
    found = (hashed.select("doc_id", F.explode("lines").alias("line")).join(common, "line")
             .groupBy("doc_id").agg(F.collect_set("line").alias("common")))
    return rows.join(found, "doc_id", "left").mapInArrow(
        _drop_lines, "doc_id long, n_lines long, n_dropped long, text string")
