import os
import random

import numpy as np
import pytest

from ledgerlens.llm.bpe import load_bpe
from ledgerlens.llm.packing import best_fit_plan, pack, pack_documents, token_pieces


def sequential_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize(("capacity", "seed"), [(10, 1), (50, 2), (300, 3)])
def test_as_few_sequences_as_one_piece_at_a_time(capacity, seed):
    lengths = [random.Random(seed + i).randint(1, capacity) for i in range(700)]
    plan = best_fit_plan({n: lengths.count(n) for n in set(lengths)}, capacity)
    ends = np.append(plan[1:, 0], len(lengths))
    used = {s for (number, _, each, first, _), end in zip(plan, ends) for s in range(first, first + -(-(end - number) // each))}
    assert len(used) == max(used) + 1 == sequential_best_fit(lengths, capacity)


@pytest.mark.parametrize("ranked_rows", [1_000_000, 20])
def test_pieces_fill_sequences_and_make_up_the_documents(docs, document_rows, ranked_rows):
    bpe = load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(token_pieces(docs, capacity=128), 128, ranked_rows).collect()
    places = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 128
    by_document = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        start, ids = by_document.setdefault(row.doc_id, (0, b""))
        assert row.start == len(ids) // 4 and len(row.ids) == 4 * row.length
        assert row.piece == 0 or row.length == 128
        by_document[row.doc_id] = (start, ids + bytes(row.ids))
    assert {i: ids for i, (_, ids) in by_document.items()} == {i: bpe.encode(t or "") + bytes(4) for i, t in document_rows}


def test_empty_table_and_long_pieces(spark, no_docs):
    assert pack(token_pieces(no_docs)).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 11)], "doc_id long, piece int, length long"), 10)
    assert pack_documents(no_docs).count() == 0


def test_tokens_are_placed_where_they_are(docs):
    found = pack_documents(docs, 128, partition_bytes=500)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, pack(token_pieces(docs, 128), 128).collect()))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan
