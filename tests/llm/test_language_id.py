import random
import zlib

import numpy as np
import pytest

from ledgerlens.llm import language_id
from ledgerlens.llm.language_id import ByteLanguageModel, identify_languages, train_language_model
from tests.llm.cases import ODD_TEXTS


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    model = ByteLanguageModel(["a", "b", "c"])
    codes, labels = rng.integers(0, 256, (5, language_id.SPAN)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    gradients, _ = model.gradients(codes, labels)
    for name, weights in model.weights.items():
        model.weights[name] = weights.astype(np.float64)
    for name, weights in model.weights.items():
        cell = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        weights[cell] += 1e-2
        above = model.gradients(codes, labels)[1]
        weights[cell] -= 2e-2
        below = model.gradients(codes, labels)[1]
        weights[cell] += 1e-2
        assert gradients[name][cell] == pytest.approx((above - below) / 2e-2, rel=0.05, abs=1e-5)


def test_reading_in_rows_and_pieces_is_the_same():
    model = ByteLanguageModel(["a", "b"])
    texts = ["some text " * 40, "x", "another one"]
    for text, (language, score) in zip(texts, model.predict(texts)):
        assert model.predict([text])[0] == (language, pytest.approx(score, abs=1e-5))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    words = {"xx": ["the", "of", "and", "thing", "with"], "yy": ["der", "und", "nicht", "über", "zu"], "zz": ["que", "los", "año", "ción", "por"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(3, 80))), lang) for i, lang in enumerate(sorted(words) * 60)]
    odd = [(1000 + i, text, None) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("crc32(cast(doc_id as string)) % 5 <> 0"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    held_out = [(i, lang) for i, _, lang in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([found[i].lang_pred == lang for i, lang in held_out]) > 0.95
    for i, text, _ in odd:
        assert (found[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= found[i].score <= 1


def test_nothing_to_learn_from(spark, docs, no_docs):
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert train_language_model(unlabelled) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(no_docs, None).count() == 0
