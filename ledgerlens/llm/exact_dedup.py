"""Exact deduplication by an exchange of compressed fingerprints.

Documents are dealt into blocks. Each block sends the sorted 64-bit
fingerprints of its texts, Golomb coded, to the owners of the fingerprint
ranges. An owner sees which fingerprints several blocks hold and answers each
block with a bitmap. Only documents marked there, or repeated within their
block, are suspects; only their texts are shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored, texts

#: Documents in a block, about; there are as many fingerprint owners as blocks.
BLOCK_ROWS = 100_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct unsigned integers as Golomb-Rice coded gaps: one byte with
    the number k of low bits, the gaps' high parts in unary, their low k bits."""
    gaps = np.diff(values, prepend=np.uint64(0))
    k = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1)
    high = (gaps >> np.uint64(k)).astype(np.int64)
    unary = np.zeros(int(high.sum()) + len(high), np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    low = (gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)
    return bytes([k]) + np.packbits(unary).tobytes() + np.packbits(low.astype(np.uint8).ravel()).tobytes()


def golomb_decode(coded: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that ``golomb_encode`` was given."""
    k = coded[0]
    low_bytes = (count * k + 7) // 8
    body = np.frombuffer(coded, np.uint8, offset=1)
    ends = np.flatnonzero(np.unpackbits(body[:len(body) - low_bytes]))[:count]
    high = np.diff(ends, prepend=-1) - 1
    low = np.unpackbits(body[len(body) - low_bytes:])[:count * k].reshape(count, k).astype(np.uint64)
    gaps = (high.astype(np.uint64) << np.uint64(k)) + (low << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def _by_owner(fingerprints: np.ndarray, owners: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted distinct fingerprints of each owner's range, counted from the
    start of the range."""
    distinct = np.unique(fingerprints)
    owner = ((distinct >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for start, values in zip(starts, np.split(distinct, starts[1:])):
        own = int(owner[start])
        yield own, values - np.uint64(-(-(own << 32) // owners) << 32)


def suspects(fingerprints: DataFrame, owners: int) -> DataFrame:
    """``doc_id`` of the rows of ``(doc_id, fingerprint)`` whose fingerprint
    occurs in more than one row."""

    def send(key: tuple, table: pa.Table) -> pa.Table:
        own = table.column("fingerprint").to_numpy().view(np.uint64)
        rows = [(owner, key[0].as_py(), len(values), golomb_encode(values)) for owner, values in _by_owner(own, owners)]
        return pa.table(list(map(list, zip(*rows))), ["owner", "block", "count", "coded"]).cast(
            pa.schema([("owner", pa.int64()), ("block", pa.int64()), ("count", pa.int64()), ("coded", pa.binary())]))

    def answer(table: pa.Table) -> pa.Table:
        lists = [golomb_decode(c, n) for c, n in zip(table.column("coded").to_pylist(), table.column("count").to_pylist())]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[counts > 1]
        bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
        return pa.table([table.column("owner"), table.column("block"), pa.array(bitmaps, pa.binary())],
                        ["owner", "block", "bitmap"])

    def mark(left: pa.Table, right: pa.Table) -> pa.Table:
        own = left.column("fingerprint").to_numpy().view(np.uint64)
        bitmaps = dict(zip(right.column("owner").to_pylist(), right.column("bitmap").to_pylist()))
        distinct, row, counts = np.unique(own, return_inverse=True, return_counts=True)
        shared = np.concatenate([np.unpackbits(np.frombuffer(bitmaps[owner], np.uint8))[:len(values)]
                                 for owner, values in _by_owner(own, owners)]).astype(bool)
        return pa.table([left.column("doc_id").filter(pa.array(((counts > 1) | shared)[row]))], ["doc_id"])

    blocks = fingerprints.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(owners)))
    bitmaps = (blocks.groupBy("block").applyInArrow(send, "owner long, block long, count long, coded binary")
               .groupBy("owner").applyInArrow(answer, "owner long, block long, bitmap binary"))
    return blocks.groupBy("block").cogroup(bitmaps.groupBy("block")).applyInArrow(mark, "doc_id long")


def normalised(text: F.Column | str) -> F.Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document.

    Documents are equal if their normalised texts are; the smallest ``doc_id``
    of a group stays. Null texts are empty ones and equal each other. Rows that
    repeat a ``doc_id`` with the same text are kept or dropped together.
    """
    rows = texts(docs).withColumn("text", normalised("text"))
    known = stored(rows.select("doc_id", F.xxhash64("text").alias("fingerprint"),
                               F.sha2("text", 256).alias("text_sha256")), "fingerprints")
    owners = 1 + known.count() // block_rows
    found = suspects(known.select("doc_id", "fingerprint"), owners).distinct()
    # Grouping by the text itself is the byte comparison; its partial sums fold
    # the copies that one task reads before anything is shuffled.
    groups = (rows.join(found, "doc_id", "left_semi").groupBy("text")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return known.join(groups, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"), "text_sha256")
