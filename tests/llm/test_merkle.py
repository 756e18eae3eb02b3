import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.merkle import FAN, build_manifest
from ledgerlens.llm.sha_states import START, finish, hex_blocks, resume, stored_bytes, words
from tests.llm.cases import documents

COLUMNS = ("doc_id", "lang", "text")
SCHEMA = "doc_id long, text string, lang string, tree string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in (row[0], row[2], row[1])]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i:i + FAN]) for i in range(0, len(found[-1]), FAN)])
    return found


def siblings(tree, place):
    for level in tree[:-1]:
        run = level[place // FAN * FAN:][:FAN]
        yield run[:place % FAN], run[place % FAN + 1:]
        place //= FAN


def checked_by_hand(rows, change):
    """For each row: id, leaf, subroot, root, proof, folded root, verified."""
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], leaf(r))) for lang in langs}
    trees = {lang: levels([leaf(r) for r in members[lang]]) for lang in langs}
    top = levels([trees[lang][-1][0] for lang in langs])
    for number, lang in enumerate(langs):
        for place, row in enumerate(members[lang]):
            path = [*siblings(trees[lang], place), *siblings(top, number)]
            folded = leaf(change(row))
            for left, right in path:
                folded = sha(*left, folded, *right)
            proof = sha(*(s for left, right in path for s in left + right))
            yield (row[0], leaf(row), trees[lang][-1][0], top[-1][0], proof, folded, folded == top[-1][0])


def test_states_can_be_stored_and_resumed():
    digests = words(os.urandom(32 * 9))
    states = resume(np.tile(START, (3, 1)), hex_blocks(digests[:3]))
    states = resume(words(stored_bytes(states)), hex_blocks(digests[3:6]))
    ends = stored_bytes(finish(states, np.full(3, 2)))
    expected = [hashlib.sha256((stored_bytes(digests[i:i + 1]) + stored_bytes(digests[i + 3:i + 4])).hex().encode()) for i in range(3)]
    assert ends == b"".join(h.digest() for h in expected)


@pytest.mark.parametrize("langs", [["en"] * 60, [None, "en", "en", "en", "é", "", *"abcdefghij"]])
def test_same_hashes_as_rehashing_everything(spark, langs):
    rows = [(i, text, langs[n % len(langs)], "x", "y") for n, (i, text) in enumerate(documents(size=120))]
    rows += [(None, "no id", "en", "x", "y"), (7_000, "alone", "zz", "x", "y"), (7_001, "long " * 200_000, "en", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)

    def change(row):
        return (row[0], row[1] and row[1].replace("a", "b"), *row[2:])

    changed = docs.withColumn("text", F.replace("text", F.lit("a"), F.lit("b")))
    found = build_manifest(docs, COLUMNS, "doc_id", "lang").check(changed, "doc_id")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, checked_by_hand(rows, change)))


def test_rows_that_share_an_id_and_rows_not_received(spark):
    docs = spark.createDataFrame([(1, "a", "en", "", ""), (1, "a", "en", "", ""), (1, "b", "en", "", ""), (2, "c", None, "", "")], SCHEMA)
    found = build_manifest(docs, COLUMNS, "doc_id", "lang").check(docs.where("doc_id = 1"), "doc_id").collect()
    assert sorted((r.id, r.verified, r.folded_root is None) for r in found) == [(1, True, False)] * 3 + [(2, False, True)]


def test_no_rows(no_docs):
    manifest = build_manifest(no_docs, ("doc_id", "text"), "doc_id", "kept")
    assert manifest.root is None and manifest.check(no_docs, "doc_id").count() == 0
