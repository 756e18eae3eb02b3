import re
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode


@pytest.mark.parametrize("block_rows", [1_000_000, 10])
def test_same_groups_as_comparing_all_texts(docs, document_rows, block_rows):
    groups = defaultdict(list)
    for doc_id, text in document_rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, block_rows).collect()}
    assert found == expected


def test_empty_table(no_docs):
    assert exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("most", [1, 300, 2**40, 2**64 - 1])
def test_golomb_round_trip(most):
    rng = np.random.default_rng(0)
    values = np.unique(rng.integers(0, most, 200, dtype=np.uint64, endpoint=True))
    assert (golomb_decode(golomb_encode(values), len(values)) == values).all()
    assert (golomb_decode(golomb_encode(values[-1:]), 1) == values[-1:]).all()
