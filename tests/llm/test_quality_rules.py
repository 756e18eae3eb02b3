import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import quality_rules
from ledgerlens.llm.quality_rules import STATISTICS, learn_rules, text_statistics, tree_rules, with_statistics
from tests.llm.cases import ODD_TEXTS, words


def counted_by_hand(text):
    """The same statistics, character by character and word by word."""
    found, letters = text.split(), [c for c in text if c.isalpha()]
    is_symbol = [not (c.isalpha() or c.isspace() or c.isnumeric()) for c in text]
    runs = [(key, list(group)) for key, group in itertools.groupby(range(len(text)), lambda i: is_symbol[i])]
    symbol_runs = [group for key, group in runs if key]
    lone = [g for g in symbol_runs if (g[0] == 0 or text[g[0] - 1].isspace()) and (g[-1] == len(text) - 1 or text[g[-1] + 1].isspace())]
    n, w = max(len(text), 1), max(len(found), 1)
    return (len(text), len(text) / w, len(text) / len(text.split("\n")), len(letters) / n,
            sum(c.isupper() for c in letters) / max(len(letters), 1), sum(c.isnumeric() and not c.isalpha() for c in text) / n,
            sum(is_symbol) / n, sum(len(g) > 1 for g in symbol_runs) / w, len(lone) / w, len(set(found)) / w,
            sum(a == b for a, b in zip(found, found[1:])) / w)


@pytest.mark.parametrize("text", [t for t in ODD_TEXTS if t is not None] + ["a && b&& !!", "#" * 9, "No no No no"])
def test_statistics_of_odd_texts(text):
    assert text_statistics(text) == pytest.approx(counted_by_hand(text))


def test_rules_of_a_tree():
    grown = """RandomForestClassificationModel: numTrees=2
  Tree 0 (weight 1.0):
    If (feature 3 <= 0.5)
     If (feature 9 > 1.0E-3)
      Predict: 0.0
     Else (feature 9 <= 1.0E-3)
      Predict: 1.0
    Else (feature 3 > 0.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    Predict: 1.0
"""
    found = [" and ".join(f"{b.statistic} {'>' if b.above else '<='} {b.limit}" for b in rule) for rule in tree_rules(grown)]
    assert found == ["letters <= 0.5", "letters <= 0.5 and distinct_words > 0.001",
                     "letters <= 0.5 and distinct_words <= 0.001", "letters > 0.5"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose (label 1), and words in capitals or followed by symbols (label 0)."""
    rng = random.Random(3)
    rows = []
    for doc_id in range(400):
        text = " ".join(words(rng, rng.randint(5, 300)))
        junk = doc_id % 4 == 0
        if junk:
            text = text.upper() if rng.random() < 0.5 else re.sub(" ", "%%% ", text)
        rows.append((doc_id, text, 0 if junk else 1, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, label int, letters string")


def test_held_out_accuracy_and_score_by_hand(labelled):
    statistics = with_statistics(labelled).join(labelled.select("doc_id", "label"), "doc_id")
    ensemble = learn_rules(statistics.where("doc_id % 5 > 0"))
    assert 0 < len(ensemble.weights) < 100
    rows = statistics.withColumn("score", ensemble.score()).where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.5) == r.label for r in rows) / len(rows) > 0.97
    for row in rows:
        odds = ensemble.intercept + sum(
            weight for rule, weight in ensemble.weights.items()
            if all((row[b.statistic] > b.limit) == b.above for b in rule))
        assert row.score == pytest.approx(1 / (1 + math.exp(-odds)))


def test_labels_of_one_kind_or_none_give_the_smoothed_share(labelled):
    statistics = with_statistics(labelled)
    for rows, share in ((statistics.limit(8).withColumn("label", F.lit(1)), 0.9),
                        (statistics.withColumn("label", F.lit(None).cast("int")), 0.5)):
        ensemble = learn_rules(rows)
        assert not ensemble.weights
        scores = [r.score for r in statistics.select(ensemble.score().alias("score")).collect()]
        assert scores == pytest.approx([share] * 400)


def test_a_bounded_sample_still_learns(labelled):
    statistics = with_statistics(labelled).join(labelled.select("doc_id", "label"), "doc_id")
    assert learn_rules(statistics, sample=200).weights


def test_null_texts_repeated_rows_and_no_rows(spark, no_docs):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "a")], "doc_id long, text string")
    assert [tuple(r) for r in with_statistics(rows).collect()] == [(1, *[0.0] * len(STATISTICS))] * 2
    assert with_statistics(no_docs).count() == 0
    assert quality_rules.learn_rules(with_statistics(no_docs).withColumn("label", F.lit(1))).weights == {}
