import random

import numpy as np
import pytest

from ledgerlens.llm import ngram_join
from ledgerlens.llm.components import components
from ledgerlens.llm.ngram_join import near_duplicates
from tests.llm.cases import words


def brute_force(rows, n=5, threshold=0.8):
    sets = {}
    for doc_id, text in rows:
        own = (text or "").lower().split()
        size = min(n, len(own))
        sets[doc_id] = frozenset(tuple(own[i:i + size]) for i in range(len(own) - size + 1)) if own else frozenset()
    similar = {i: {j for j, b in sets.items() if a and b and len(a & b) >= threshold * len(a | b)} | {i} for i, a in sets.items()}
    classes = {i: i for i in sets}
    for _ in sets:
        classes = {i: min(classes[j] for j in similar[i]) for i in sets}
    return {i: (classes[i], len({sets[j] for j in similar[i]} - {sets[i]}), sum(sets[j] == sets[i] for j in similar[i])) for i in sets}


@pytest.fixture(scope="module")
def rows(document_rows):
    rng = random.Random(5)
    base = words(rng, 200)
    chains = []
    for i in range(60):  # copies that drift apart, so that classes need chains of links
        base = list(base)
        base[rng.randrange(200)] = f"new{i}"
        chains.append((1000 + i * 7 % 61, " ".join(base)))
    return document_rows + chains


@pytest.mark.parametrize(("crowded", "block"), [(500, 1_000), (8, 16)])
def test_same_classes_and_links_as_comparing_all_pairs(spark, rows, monkeypatch, crowded, block):
    monkeypatch.setattr(ngram_join, "CROWDED", crowded)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = brute_force(rows)
    assert {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in found} == expected
    assert len({c for c, _, _ in expected.values()}) < len(rows) - 50


def test_runs_find_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    first, other = rng.integers(0, 2**32, (2, 40_000, ngram_join.SKETCH), np.uint32)
    second = np.where(rng.random(first.shape) < 0.8, first, other)
    runs = ngram_join.runs_for(0.8)
    together = (ngram_join.paths(first, runs)[:, :, -1] == ngram_join.paths(second, runs)[:, :, -1]).any(axis=1)
    assert together.mean() > ngram_join.RECALL - 0.001


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60), (80, 80)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted([(i, 1) for i in range(1, 41)] + [(50, 50), (60, 50), (70, 50)])


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).count() == 0
