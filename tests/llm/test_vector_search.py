import math
import random

import numpy as np
import pytest

from ledgerlens.llm.vector_search import Shard, scaled, top_inner_products


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(3)
    rows = [[rng.gauss(0, 0.4) for _ in range(12)] for _ in range(300)]
    rows[40:80] = [rows[7]] * 40
    rows[90:95] = [None, [], [1.0, None], [math.nan] * 12, [math.inf] * 12]
    rows[95:97] = [[0.0] * 12, [0.5, 0.5]]
    return list(enumerate(rows))


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(20_000, 1_000), (70, 6)])
def test_same_results_as_scoring_all(spark, vectors, shard_rows, block_rows):
    table = scaled(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    whole = {r.vec_id: r.vector for r in table.collect()}
    assert set(whole) == set(range(300)) - {90, 91, 92, 93, 94}
    found = top_inner_products(table.where("vec_id % 5 = 0"), table, 20, shard_rows, block_rows).collect()
    expected = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (5, [3, -9])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_inner_products(table, table).collect())) == [(0, 1, 5, -15), (5, 1, 0, -15)]
    assert top_inner_products(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1, 2 ** 17])
def test_most_vectors_are_not_scored_in_full(scale):
    rng = np.random.default_rng(5)
    # Values fall off quickly, so a few dimensions decide.
    matrix = (rng.normal(size=(3000, 16)) * 1000 / 2.0 ** np.arange(16)).astype(np.int64) * scale
    shard, ids = Shard(np.arange(3000), matrix), np.arange(0, 3000, 100)
    essential, _ = shard._essential(matrix[ids], shard._least(matrix, matrix[ids], ids, 5))
    assert essential.mean() < 0.6
    for query_id, (found, scores) in zip(ids, shard.search(ids, matrix[ids], 5)):
        whole = matrix @ matrix[query_id]
        expected = [i for i in np.lexsort((np.arange(3000), -whole)) if i != query_id][:5]
        assert found.tolist() == expected and scores.tolist() == whole[expected].tolist()
