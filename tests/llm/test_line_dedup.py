from collections import Counter

import pytest

from ledgerlens.llm.line_dedup import drop_common_lines


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


@pytest.mark.parametrize("batches", [1, 6])
def test_same_lines_as_counting_all(docs, document_rows, batches):
    held = Counter(k for _, text in document_rows for k in {key(x) for x in (text or "").split("\n")} if k)
    expected = {}
    for doc_id, text in document_rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if held[key(x)] < 5]
        expected[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    rows = drop_common_lines(docs, common_at=5, batches=batches).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in rows} == expected
    assert any(r.n_dropped for r in rows)


def test_empty_table(no_docs):
    assert drop_common_lines(no_docs).count() == 0
