"""Byte-pair encoding and decoding by forced-boundary splitting.

A merge can only join two bytes that stand side by side inside some token of
the vocabulary. Where two neighbouring bytes never do, every encoding has a
boundary, so the text can be cut there and its fragments encoded on their own.
In a whole text, the cuts used are those between the last byte of a visible
character and white space: the vocabulary has no token with such a pair (this is
checked when it is loaded), and its split pattern never looks back across one.
The pattern also ends a piece before the last white space of a run. Such pieces
of white space alone are cut at every pair of bytes that no token holds. Fragments
are mostly single words, so each distinct one is encoded once and then looked up.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ledgerlens.llm.common import release_memory, small_batches, texts, tokenizer_file

#: The split pattern of the byte-level vocabulary: words, numbers and symbols
#: with their leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space and the rest, as the split pattern tells them apart: the
#: separators 1C to 1F, white space to Python, are symbols there.
SPACE, VISIBLE = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
FRAGMENT = re.compile(f"{SPACE}+(?!{VISIBLE})|{SPACE}?{VISIBLE}+")
VISIBLE_PART = re.compile(VISIBLE)

#: Encoded fragments that a Python worker remembers, of less than 100 characters
#: each and some 200 bytes with their ids; it starts anew when full.
CACHE_SIZE = 150_000


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others, in order, as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library.

    ``encode`` and ``decode`` give what that library gives with
    ``add_special_tokens=False`` and ``skip_special_tokens=False``. Ids are kept
    as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _byte_characters()
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in added}
        if sorted(ranks.values()) != list(range(len(ranks))) or spec.get("normalizer"):
            raise ValueError(f"{path}: not a plain byte-level vocabulary in merge order")
        self.core = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})
        self.token_bytes = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in added.items()}
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None

        crossing = re.compile(VISIBLE + SPACE)
        self.can_cut = not any(crossing.search(token.decode("utf-8", errors="replace")) for token in ranks)
        self.cache: dict[str, bytes] = {}
        pairs = {token[i:i + 2] for token in ranks for i in range(len(token) - 1)}
        self.joined = np.zeros((256, 256), bool)
        self.joined[tuple(np.frombuffer(b"".join(pairs), np.uint8).reshape(-1, 2).T)] = True

    def _encode_white_space(self, piece: str) -> list[int]:
        """The ids of a piece of white space, without the split pattern, which
        overflows on long ones."""
        data = piece.encode()
        codes = np.frombuffer(data, np.uint8)
        cuts = [0, *(np.flatnonzero(~self.joined[codes[:-1], codes[1:]]) + 1).tolist(), len(data)]
        return [i for a, b in zip(cuts, cuts[1:]) for i in self.core._encode_single_piece(data[a:b])]

    def _encode_new(self, fragment: str) -> bytes:
        if len(self.cache) >= CACHE_SIZE:
            self.cache.clear()
        encode = self.core.encode_ordinary if VISIBLE_PART.search(fragment) else self._encode_white_space
        ids = np.array(encode(fragment), "<u4").tobytes()
        if len(fragment) < 100:
            self.cache[fragment] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        known = self.cache.get
        fragments = FRAGMENT.findall(text) if self.can_cut else [text]
        return b"".join([known(f) or self._encode_new(f) for f in fragments])

    def encode(self, text: str) -> bytes:
        """The ids of ``text``; written-out special tokens become their ids."""
        if not any(t in text for t in self.added):
            return self._encode_plain(text)
        return b"".join(self.added.get(part) or self._encode_plain(part)
                        for part in self.split_added.split(text) if part)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        tokens = map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", errors="replace")


@functools.lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The vocabulary at ``path``, loaded once per Python process."""
    release_memory()
    return ByteBpe(path)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` of every document, whole texts; ``ids`` holds
    little-endian unsigned 32-bit integers. A null text has no ids."""
    path = tokenizer_file(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        for batch in small_batches(batches):
            ids = [bpe.encode(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return texts(docs).mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(doc_id, ids, text)``: the ids of ``encode_documents`` and their text."""
    path = tokenizer_file(tokenizer)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        for batch in small_batches(batches, "ids"):
            decoded = [bpe.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.string())],
                                  ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
