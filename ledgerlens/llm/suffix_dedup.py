"""Removing passages that earlier documents already have, by sorting suffixes.

A byte goes if some 50-byte string that covers it also starts in a document
with a smaller id. Sorting every suffix of a corpus would shuffle each byte
fifty times, so only *anchored* suffixes travel: of the 16-byte grams in a
50-byte string, those with the least hash are its anchors. Equal strings have
equal anchors in equal places, so comparing the surroundings of equal anchors
finds every repeat.

1. Documents are dealt into blocks. Each block sends the keys of its anchors, a
   key being the leading bytes of the suffix and a hash of the rest of the gram,
   to the range that sampled splitters assign. Ranges answer with bitmaps of the
   keys that other blocks have too.
2. For those, the surroundings travel to the same ranges, equal ones of a block
   once. A range sorts the suffixes that start in them by multikey quicksort,
   eight bytes at a time, and so sees which documents share a string. The
   surroundings reach to both sides of the anchor: strings that start before it,
   in another range's part of the order, are compared here as well.
3. The spans found go back to the blocks, which cut them out.

Splitters cut between keys, hashes included, so a frequent word at the start of
suffixes is spread over several ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.common import release_memory, text_bytes, texts

#: Bytes of a string that counts as repeated, and of an anchor.
LENGTH, GRAM = 50, 16

#: Bytes that a string can have before its anchor, and grams it has.
BEFORE = LENGTH - GRAM
GRAMS = BEFORE + 1
AROUND = BEFORE + LENGTH

#: Text bytes in a block, about, and bytes whose grams are hashed at a time.
BLOCK_BYTES, CHUNK_BYTES = 8 << 20, 1 << 17

#: Documents sampled for splitters, and how much of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 400, 10_000

HASH_FACTOR, MIX_FACTOR = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


class Block:
    """Texts laid end to end, in an order that does not depend on how they came."""

    def __init__(self, ids: list[int], values: list[str]):
        encoded = [text.encode() for text in values]
        #: Where each row was.
        self.order = sorted(range(len(ids)), key=lambda row: (ids[row], encoded[row]))
        self.ids = np.array([ids[row] for row in self.order], np.int64)
        self.texts = [encoded[row] for row in self.order]
        self.ends = np.cumsum([len(text) for text in self.texts], dtype=np.int64)
        self.starts = self.ends - [len(text) for text in self.texts]
        self.data = np.frombuffer(b"".join(self.texts) + bytes(8), np.uint8)
        self.size = len(self.data) - 8


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of all anchors. Of equal least hashes in a string, each
    is an anchor."""
    whole = np.zeros(block.size, bool)  # whether a string of full length starts here
    for start, end in zip(block.starts, block.ends):
        whole[start:max(start, end - LENGTH + 1)] = True
    positions, keys = [], []
    for start in range(0, block.size, CHUNK_BYTES):
        low, high = max(0, start - LENGTH), min(block.size, start + CHUNK_BYTES + 2 * LENGTH)
        if high - low < LENGTH:
            continue
        hashes, factor = block.data[low:high].astype(np.uint64) + np.uint64(1), HASH_FACTOR
        for width in (1, 2, 4, 8):
            hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
            factor = factor * factor % 2**64
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(MIX_FACTOR)
        hashes ^= hashes >> np.uint64(29)
        hashes |= np.uint64(1)
        least = _extreme(hashes, GRAMS, np.minimum) * whole[low:high - LENGTH + 1]
        edge = np.zeros(GRAMS - 1, np.uint64)
        found = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), GRAMS, np.maximum) == hashes)
        chosen = found[(found + low >= start) & (found + low < start + CHUNK_BYTES)]
        positions.append(chosen + low)
        keys.append(hashes[chosen] >> np.uint64(24))
    if not positions:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.concatenate(positions)
    lead = sum(block.data[at + i].astype(np.uint64) << np.uint64(56 - 8 * i) for i in range(3))
    return at, lead | np.concatenate(keys)


def _split(keys: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The parts of sorted ``keys`` in each range between ``bounds``."""
    cuts = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
    for i in np.flatnonzero(np.diff(cuts)):
        yield int(i), slice(cuts[i], cuts[i + 1])


def _planes(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with their first bytes together and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _from_planes(data: bytes, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def multikey_groups(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of eight-byte words, the first word first, looking at further
    words only of rows that are still equal. Returns the rows that equal some
    other row, equal ones together, and the number of each one's group."""
    rows, group = np.arange(len(words)), np.zeros(len(words), np.int64)
    for column in range(words.shape[1]):
        word = words[rows, column]
        order = np.argsort(word, kind="stable")
        if column:
            order = order[np.argsort(group[order], kind="stable")]
        rows, word, group = rows[order], word[order], group[order]
        new = np.ones(len(rows), bool)
        new[1:] = (word[1:] != word[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new) - 1
        equal = np.bincount(group, minlength=1)[group] > 1 if len(rows) else new
        rows, group = rows[equal], group[equal]
    return rows, group


def _shared_in_block(block: Block, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, each anchor's index among them, and which of them
    several of the block's documents have."""
    distinct, index = np.unique(keys, return_inverse=True)
    document = np.searchsorted(block.ends, at, side="right")
    first, last = np.full(len(distinct), len(block.ids)), np.full(len(distinct), -1)
    np.minimum.at(first, index, document)
    np.maximum.at(last, index, document)
    return distinct, index, first != last


def _surroundings(block: Block, at: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What stands around each anchor, zeros outside its document, and how many
    bytes of the document there are before it and from it on."""
    before = np.minimum(at - block.starts[document], BEFORE)
    after = np.minimum(block.ends[document] - at, LENGTH)
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), block.data, np.zeros(LENGTH, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, AROUND)[at]
    column = np.arange(AROUND)
    around = around * ((column >= BEFORE - before[:, None]) & (column < BEFORE + after[:, None]))
    return around, before, after


def _equal_rows(rows: np.ndarray) -> np.ndarray:
    """For each row of bytes, the number of its class of equal rows."""
    packed = np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(row, len(numbers)) for row in packed.tolist()], np.int64)


def _repeated_starts(around: np.ndarray, before: np.ndarray, after: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each surroundings and each place where a string around the anchor can
    start, the smallest document that has this string; ``first`` is the smallest
    document that has the surroundings."""
    found = np.repeat(first[:, None], GRAMS, axis=1)
    for place in range(GRAMS):
        own = np.flatnonzero((place >= BEFORE - before) & (place + LENGTH <= BEFORE + after))
        strings = np.zeros((len(own), -(-LENGTH // 8) * 8), np.uint8)
        strings[:, :LENGTH] = around[own, place:place + LENGTH]
        rows, group = multikey_groups(strings.view(">u8").astype(np.uint64))
        if len(rows):
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            least = np.minimum.reduceat(first[own[rows]], starts)
            found[own[rows], place] = np.repeat(least, np.diff(starts, append=len(rows)))
    return found


def _spans(found: np.ndarray, member: np.ndarray, surroundings: np.ndarray, ids: np.ndarray, at: np.ndarray,
           before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members and the start and end of what they repeat from smaller documents."""
    places = np.arange(GRAMS)
    fits = (places >= BEFORE - before[surroundings, None]) & (places + LENGTH <= BEFORE + after[surroundings, None])
    repeated = np.zeros((len(member), GRAMS + 2), np.int8)
    repeated[:, 1:-1] = fits & (found[surroundings] < ids[:, None])
    change = np.diff(repeated, axis=1)
    row, start = np.nonzero(change == 1)
    end = np.nonzero(change == -1)[1]
    return member[row], at[row] + start - BEFORE, at[row] + end - 1 - BEFORE + LENGTH


def repeated_spans(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``texts`` in blocks, and for each block rows of packed ``spans``: a
    document's number in the block, start and end."""
    parts = 1 + text_bytes(rows) // BLOCK_BYTES
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    sample = (rows.select("doc_id", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect())
    sampled = np.sort(anchors(Block([r.doc_id for r in sample], [r.text for r in sample]))[1])
    bounds = sampled[np.arange(1, parts) * len(sampled) // parts] if len(sampled) else sampled

    def as_block(table: pa.Table) -> Block:
        return Block(table.column("doc_id").to_pylist(), table.column("text").to_pylist())

    def send_keys(key: tuple, table: pa.Table) -> pa.Table:
        keys = np.unique(anchors(as_block(table))[1])
        sent = [(part, _planes(keys[own])) for part, own in _split(keys, bounds)]
        return pa.table([pa.array([p for p, _ in sent], pa.int64()), pa.array([key[0].as_py()] * len(sent), pa.int64()),
                         pa.array([k for _, k in sent], pa.binary())], ["part", "block", "keys"])

    def find_shared(table: pa.Table) -> pa.Table:
        sent = [_from_planes(keys) for keys in table.column("keys").to_pylist()]
        values = np.sort(np.concatenate(sent))
        shared = np.unique(values[1:][values[1:] == values[:-1]])
        bitmaps = [np.packbits(np.isin(keys, shared, assume_unique=True)).tobytes() for keys in sent]
        return pa.table([table.column("part"), table.column("block"), pa.array(bitmaps, pa.binary())],
                        ["part", "block", "bitmap"])

    def send_surroundings(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        release_memory()
        block = as_block(left)
        at, keys = anchors(block)
        distinct, index, shared = _shared_in_block(block, at, keys)
        bitmaps = dict(zip(right.column("part").to_pylist(), right.column("bitmap").to_pylist()))
        for part, own in _split(distinct, bounds):
            shared[own] |= np.unpackbits(np.frombuffer(bitmaps[part], np.uint8))[:own.stop - own.start].astype(bool)
        order = np.argsort(index, kind="stable")
        order = order[shared[index[order]]]
        sent = []
        for part, own in _split(keys[order], bounds):
            places = at[order[own]]
            document = np.searchsorted(block.ends, places, side="right")
            around, before, after = _surroundings(block, places, document)
            shape = np.column_stack([around, before.astype(np.uint8), after.astype(np.uint8)])
            same = _equal_rows(shape)
            _, first = np.unique(same, return_index=True)
            members = np.column_stack([same, document, block.ids[document], places - block.starts[document]])
            sent.append((part, zstandard.compress(shape[first].tobytes(), 1), _planes(np.ascontiguousarray(members.T))))
        return pa.table([pa.array([s[0] for s in sent], pa.int64()), pa.array([key[0].as_py()] * len(sent), pa.int64()),
                         pa.array([s[1] for s in sent], pa.binary()), pa.array([s[2] for s in sent], pa.binary())],
                        ["part", "block", "around", "members"])

    def compare(table: pa.Table) -> pa.Table:
        release_memory()
        shapes = [np.frombuffer(zstandard.decompress(a), np.uint8).reshape(-1, AROUND + 2) for a in table.column("around").to_pylist()]
        members = [_from_planes(m, np.int64).reshape(4, -1) for m in table.column("members").to_pylist()]
        same = _equal_rows(np.concatenate(shapes))
        _, rows = np.unique(same, return_index=True)
        shape = np.concatenate(shapes)[rows]
        offsets = np.cumsum([0, *map(len, shapes)])
        classes = [same[offset + own[0]] for offset, own in zip(offsets, members)]
        first = np.full(len(rows), np.iinfo(np.int64).max)
        for own, of in zip(members, classes):
            np.minimum.at(first, of, own[2])
        around, before, after = shape[:, :AROUND], shape[:, AROUND].astype(np.int64), shape[:, AROUND + 1].astype(np.int64)
        found = _repeated_starts(around, before, after, first)
        spans = [_planes(np.concatenate(_spans(found, own[1], of, own[2], own[3], before, after)).astype(np.int64))
                 for own, of in zip(members, classes)]
        return pa.table([table.column("block"), pa.array(spans, pa.binary())], ["block", "spans"])

    shared = (blocks.groupBy("block").applyInArrow(send_keys, "part long, block long, keys binary")
              .groupBy("part").applyInArrow(find_shared, "part long, block long, bitmap binary"))
    spans = (blocks.groupBy("block").cogroup(shared.groupBy("block"))
             .applyInArrow(send_surroundings, "part long, block long, around binary, members binary")
             .groupBy("part").applyInArrow(compare, "block long, spans binary"))
    return blocks, spans


def _united(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


def remove_repeated_passages(docs: DataFrame, *others: str) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document, and its
    columns ``others``.

    Each byte is removed that is covered by a 50-byte string which also starts in
    a document with a smaller id. Strings are judged on the whole input, whatever
    is removed elsewhere, and never reach over the end of a document. ``kept`` has
    the remaining bytes, which may begin or end within a character. A null text is
    empty; a document shorter than 50 bytes stays as it is. Rows that share an id
    do not take passages from each other.
    """

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        release_memory()
        block = Block(left.column("doc_id").to_pylist(), left.column("text").to_pylist())
        spans = [_from_planes(s, np.int64).reshape(3, -1) for s in right.column("spans").to_pylist()]
        number, start, end = np.concatenate([np.zeros((3, 0), np.int64), *spans], axis=1)
        order = np.argsort(number, kind="stable")
        own = np.searchsorted(number[order], np.arange(len(block.ids) + 1))
        removed, runs, kept = [], [], []
        for i, text in enumerate(block.texts):
            mine = order[own[i]:own[i + 1]]
            starts, ends = _united(start[mine], end[mine]) if len(mine) else (mine, mine)
            edges = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(len(text) - len(kept[-1]))
            runs.append(len(starts))
        return pa.table([pa.array(block.ids), pa.array([len(t) for t in block.texts], pa.int64()),
                         pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary()),
                         *left.select(others).take(block.order).columns],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *others])

    rows = texts(docs, *others)
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    blocks, spans = repeated_spans(rows)
    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        cut, StructType(schema.fields + rows.select(*others).schema.fields))


def whole_characters(kept: str) -> F.Column:
    """The column ``kept`` as text, without characters that a cut has split."""

    @F.pandas_udf("string")
    def decoded(values: pd.Series) -> pd.Series:
        return values.map(lambda data: data.decode(errors="ignore"))

    return decoded(kept)
