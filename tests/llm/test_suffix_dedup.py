import pytest

from ledgerlens.llm import suffix_dedup
from ledgerlens.llm.suffix_dedup import remove_repeated_passages


def brute_force(rows):
    owner = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            owner[data[i:i + 50]] = min(doc_id, owner.get(data[i:i + 50], doc_id))
    result = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if owner[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        runs = len([1 for i, g in enumerate(gone) if g and not (i and gone[i - 1])])
        result[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return result


@pytest.mark.parametrize("block_bytes", [8 << 20, 9_000])
def test_same_bytes_as_comparing_all_strings(docs, document_rows, monkeypatch, block_bytes):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs).collect()}
    expected = brute_force(document_rows)
    assert rows == expected
    assert sum(r[1] > 0 for r in expected.values()) > 10


def test_anchors_do_not_depend_on_chunks(document_rows, monkeypatch):
    block = suffix_dedup.Block(*zip(*((i, t or "") for i, t in document_rows)))
    at, keys = suffix_dedup.anchors(block)
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 777)
    in_chunks = suffix_dedup.anchors(block)
    assert at.tolist() == in_chunks[0].tolist() and keys.tolist() == in_chunks[1].tolist()


def test_empty_table(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
