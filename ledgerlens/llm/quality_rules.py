"""Text quality by a sparse ensemble of readable rules.

Small decision trees are grown on labelled documents. Every path from a root
becomes a rule: a conjunction of bounds on text statistics, such as "over 4 % of
characters are symbols and at most half of the words are distinct". A logistic
regression with a lasso penalty then weighs the rules and drops most of them.
What is left is compiled into one Spark column, so that scoring is a projection
over the statistics.
"""

from __future__ import annotations

import functools
import math
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import small_batches, stored, texts

#: Labelled documents that the rules are learned from, about; chosen by a hash of the id.
SAMPLE_DOCUMENTS = 50_000

#: Trees, their depth, and the weight of the lasso penalty.
TREES, DEPTH, PENALTY = 16, 3, 0.002

_NODE = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


#: What the rules look at, in this order; 0 where there is nothing to count.
STATISTICS = ("characters", "word_length", "line_length", "letters", "capitals", "digits", "symbols", "symbol_runs",
              "lone_symbols", "distinct_words", "repeated_words")

SPACE, LETTER, CAPITAL, DIGIT, SYMBOL = range(5)


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every Unicode character, by code point."""
    kinds = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    for code, character in enumerate(map(chr, range(sys.maxunicode + 1))):
        if character.isalpha():
            kinds[code] = CAPITAL if character.isupper() else LETTER
        elif character.isspace():
            kinds[code] = SPACE
        elif character.isnumeric():
            kinds[code] = DIGIT
    return kinds


def text_statistics(text: str) -> tuple[float, ...]:
    """The ``STATISTICS`` of a whole text: lengths, and shares of its characters,
    letters (for capitals) or words."""
    kinds = character_kinds()[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    words = text.split()
    spaces, small, capitals, digits, symbols = np.bincount(kinds, minlength=5).tolist()
    edges = np.flatnonzero(np.diff(kinds == SYMBOL, prepend=False, append=False))
    first, after = edges[::2], edges[1::2]
    around = np.concatenate(([SPACE], kinds, [SPACE]))
    lone = np.count_nonzero((around[first] == SPACE) & (around[after + 1] == SPACE))
    length, n_words, letters = max(len(text), 1), max(len(words), 1), small + capitals
    return (len(text), len(text) / n_words, len(text) / (text.count("\n") + 1), letters / length, capitals / max(letters, 1),
            digits / length, symbols / length, np.count_nonzero(after - first > 1) / n_words, lone / n_words,
            len(set(words)) / n_words, sum(map(eq, words, words[1:])) / n_words)


@dataclass(frozen=True)
class Bound:
    """``statistic <= limit``, or ``> limit`` where ``above``."""

    statistic: str
    above: bool
    limit: float

    def holds(self) -> Column:
        return F.col(self.statistic) > self.limit if self.above else F.col(self.statistic) <= self.limit


Rule = tuple[Bound, ...]


def tree_rules(description: str) -> list[Rule]:
    """The rules of all paths in Spark's description of a tree ensemble, each once."""
    path: list[tuple[int, Bound]] = []
    rules: dict[Rule, None] = {}
    for line in description.splitlines():
        node = _NODE.match(line)
        if node is None:
            continue
        depth, feature, sign, limit = len(node[1]), int(node[2]), node[3], float(node[4])
        path = [step for step in path if step[0] < depth] + [(depth, Bound(STATISTICS[feature], sign == ">", limit))]
        rules[tuple(bound for _, bound in path)] = None
    return list(rules)


def holds(rule: Rule) -> Column:
    return functools.reduce(and_, (bound.holds() for bound in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights, and the log odds of label 1 where none holds."""

    weights: dict[Rule, float]
    intercept: float

    def score(self) -> Column:
        """The probability of label 1, from columns named like ``STATISTICS``."""
        terms = (F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.weights.items())
        return 1 / (1 + F.exp(-functools.reduce(Column.__add__, terms, F.lit(self.intercept))))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every text, stored so that texts are read
    once; a null text is empty. Rows without an id are left out."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [text_statistics(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array(values, pa.float64()) for values in zip(*rows)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return stored(texts(docs).mapInArrow(measure, schema), "text-statistics")


def learn_rules(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> RuleEnsemble:
    """Learn from ``labelled (doc_id, label, statistics ...)``; rows with other
    labels than 0 and 1 take no part. Without both labels there are no rules, and
    the score is the smoothed share of label 1."""
    labelled = labelled.where("label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"), *STATISTICS)
    rows, ones = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, rows):
        share = (ones + 1) / (rows + 2)
        return RuleEnsemble({}, math.log(share / (1 - share)))
    if rows > sample:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int((1 << 32) * sample / rows))
    labelled = stored(labelled, "labelled-statistics")

    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=1)
    grown = forest.fit(labelled.select("label", array_to_vector(F.array(*STATISTICS)).alias("statistics")))
    rules = tree_rules(grown.toDebugString)
    if not rules:
        return RuleEnsemble({}, math.log(ones / (rows - ones)))

    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, maxIter=60)
    fitted = lasso.fit(labelled.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("rules")))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray()) if w}
    return RuleEnsemble(weights, float(fitted.intercept))
