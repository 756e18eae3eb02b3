"""Language identification by a bidirectional gated recurrent network over bytes.

Two recurrent passes, one from each side, read a text's bytes; together they
give every position a probability for each language. A document gets the mean
over its positions. The network is trained here, in numpy, by backpropagation
through time on a bounded sample of labelled documents; applying it is a map
over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import small_batches, texts

#: Units of each direction, and bytes that a pass reads from a fresh state.
UNITS, SPAN = 8, 64

#: Pieces of text that are read side by side.
PIECES = 4096

#: The training sample: documents of each language, characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 400, 3_000

#: Training steps, pieces in each, and the step size of Adam at the start.
STEPS, STEP_PIECES, STEP_SIZE = 240, 160, 0.03

UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def pieces(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes cut into rows of ``SPAN``, and how many of each row are text."""
    rows = -(-len(data) // SPAN)
    codes = np.frombuffer(data.ljust(rows * SPAN, b"\0"), np.uint8).reshape(rows, SPAN)
    return codes, np.minimum(SPAN, len(data) - SPAN * np.arange(rows))


class ByteLanguageModel:
    """The network. For each direction, ``input`` has a row for each byte and
    ``state`` a row for each unit, with columns for update gate, reset gate and
    candidate; ``output`` turns the units into scores of the languages."""

    def __init__(self, languages: list[str], seed: int = 0):
        self.languages = languages
        rng = np.random.default_rng(seed)

        def start(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {f"{kind}{side}": start(*shape, scale=scale) for side in (0, 1) for kind, shape, scale in (
            ("input", (256, 3 * UNITS), 0.3), ("state", (UNITS, 3 * UNITS), 0.3), ("output", (UNITS, len(languages)), 0.3))}
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _step(self, side: int, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """One byte of each piece: the gates, the candidate, what the candidate has
        of the old state before its gate, and the new state."""
        given = self.weights[f"input{side}"].take(codes, axis=0)
        kept = state @ self.weights[f"state{side}"]
        gates = _sigmoid(given[:, :2 * UNITS] + kept[:, :2 * UNITS])
        update, reset, recalled = gates[:, :UNITS], gates[:, UNITS:], kept[:, 2 * UNITS:]
        candidate = np.tanh(given[:, 2 * UNITS:] + reset * recalled)
        return update, reset, candidate, recalled, candidate + update * (state - candidate)

    def probabilities(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each piece, the sum of its positions' language probabilities.

        The same steps as in training, with pieces along the rows of arrays, so
        that each gate is one run of memory.
        """
        count = len(codes)
        real = (np.arange(SPAN)[:, None] < lengths).astype(np.float32)
        by_position = np.ascontiguousarray(codes.T).astype(np.intp)
        ahead = np.empty((SPAN, len(self.languages), count), np.float32)
        total = np.zeros((len(self.languages), count), np.float32)
        for side, order in ((0, range(SPAN)), (1, range(SPAN - 1, -1, -1))):
            given, recurrent, output = (np.ascontiguousarray(self.weights[f"{kind}{side}"].T) for kind in ("input", "state", "output"))
            state = np.zeros((UNITS, count), np.float32)
            for t in order:
                new, kept = given.take(by_position[t], axis=1, mode="clip"), recurrent @ state
                gates = _sigmoid(new[:2 * UNITS] + kept[:2 * UNITS])
                candidate = np.tanh(new[2 * UNITS:] + gates[UNITS:] * kept[2 * UNITS:])
                state = candidate + gates[:UNITS] * (state - candidate)
                if side == 0:
                    np.matmul(output, state, out=ahead[t])
                else:
                    state *= real[t]
                    scores = np.exp(ahead[t] + output @ state + self.weights["bias"][:, None])
                    total += scores * (real[t] / scores.sum(axis=0))
        return total.T

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Backpropagation through time of the mean cross-entropy over all
        positions of full pieces, and its value."""
        count = len(codes)
        steps = {0: range(SPAN), 1: range(SPAN - 1, -1, -1)}
        states = np.zeros((2, SPAN, count, UNITS), np.float32)
        trace: dict[tuple[int, int], tuple] = {}
        for side, order in steps.items():
            state = np.zeros((count, UNITS), np.float32)
            for t in order:
                *parts, new = self._step(side, codes[:, t], state)
                trace[side, t] = (*parts, state)
                states[side, t] = state = new
        scores = _softmax(sum(states[side] @ self.weights[f"output{side}"] for side in (0, 1)) + self.weights["bias"])
        picked = scores[:, np.arange(count), labels]
        loss = float(-np.log(picked + 1e-9).mean())
        scores[:, np.arange(count), labels] -= 1
        scores /= scores.shape[0] * count
        found = {"bias": scores.sum(axis=(0, 1))}
        for side, order in steps.items():
            found[f"output{side}"] = np.einsum("tnu,tnl->ul", states[side], scores, optimize=True)
            from_output = scores @ self.weights[f"output{side}"].T
            recurrent = self.weights[f"state{side}"]
            given, kept = np.zeros((SPAN, count, 3 * UNITS), np.float32), np.zeros_like(recurrent)
            carried = np.zeros((count, UNITS), np.float32)
            for t in reversed(order):
                update, reset, candidate, recalled, old = trace[side, t]
                error = from_output[t] + carried
                to_candidate = error * (1 - update) * (1 - candidate**2)
                to_reset = to_candidate * recalled * reset * (1 - reset)
                to_update = error * (old - candidate) * update * (1 - update)
                given[t] = np.concatenate([to_update, to_reset, to_candidate], axis=1)
                to_kept = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
                kept += old.T @ to_kept
                carried = error * update + to_kept @ recurrent.T
            found[f"state{side}"] = kept
            cells = codes.T[:, :, None] * np.int64(3 * UNITS) + np.arange(3 * UNITS)
            found[f"input{side}"] = np.bincount(cells.ravel(), given.ravel(), 256 * 3 * UNITS).reshape(256, -1)
        return found, loss

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Adam over random full pieces, as many of each language."""
        rng = np.random.default_rng(seed)
        of_label = [np.flatnonzero(labels == i) for i in range(len(self.languages))]
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(own, -(-STEP_PIECES // len(of_label))) for own in of_label])
            gradients, _ = self.gradients(codes[chosen], labels[chosen])
            size = STEP_SIZE * (1 - (step - 1) / steps)
            for name, gradient in gradients.items():
                first[name] += 0.1 * (gradient - first[name])
                second[name] += 0.01 * (gradient**2 - second[name])
                mean, square = first[name] / (1 - 0.9**step), second[name] / (1 - 0.99**step)
                self.weights[name] -= (size * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)

    def predict(self, documents: list[str]) -> list[tuple[str, float]]:
        """Language and mean probability of each text, read to its end."""
        encoded = [text.encode() for text in documents]
        cut = [pieces(data) for data in encoded]
        codes, lengths = (np.concatenate(x) for x in zip(*cut))
        sums = [self.probabilities(codes[i:i + PIECES], lengths[i:i + PIECES]) for i in range(0, len(codes), PIECES)]
        totals = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(np.concatenate([*sums, np.zeros((0, len(self.languages)))]), axis=0, dtype=np.float64)])
        ends = np.cumsum([len(c) for c, _ in cut])
        found = []
        for text, data, start, end in zip(documents, encoded, [0, *ends[:-1]], ends):
            if has_letter(text):
                mean = (totals[end] - totals[start]) / len(data)
                best = int(mean.argmax())
                found.append((self.languages[best], float(np.clip(mean[best], 0, 1))))
            else:
                found.append((UNDETERMINED, 0.0))
        return found


def train_language_model(labelled: DataFrame) -> ByteLanguageModel | None:
    """A model of the languages in ``labelled (doc_id, text, lang)``; ``None`` if
    no row has a text and a language.

    It learns from at most ``SAMPLE_DOCUMENTS`` documents of each language, those
    with the least hashes of their id, and ``SAMPLE_CHARACTERS`` characters of
    each, from a place that depends on the id.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit("language sample"))
    start = F.pmod(order, F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARACTERS)) + 1
    sample = (labelled.where("doc_id is not null and text is not null and lang is not null")
              .select("doc_id", "lang", F.col("text").substr(start.cast("int"), F.lit(SAMPLE_CHARACTERS)).alias("text"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")))
              .where(F.col("place") <= SAMPLE_DOCUMENTS).orderBy("lang", "place").collect())
    languages = sorted({row.lang for row in sample})
    if not languages:
        return None
    cut = [(codes[lengths == SPAN] if (lengths == SPAN).any() else codes, languages.index(row.lang))
           for row in sample for codes, lengths in [pieces(row.text.encode())]]
    codes, labels = np.concatenate([c for c, _ in cut]), np.repeat([i for _, i in cut], [len(c) for c, _ in cut])
    languages = [language for i, language in enumerate(languages) if (labels == i).any()]
    labels = np.unique(labels, return_inverse=True)[1]
    if not languages:
        return None
    model = ByteLanguageModel(languages)
    model.fit(codes, labels)
    return model


def identify_languages(docs: DataFrame, model: ByteLanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document; ``score`` is the mean
    probability of the language over the text. Texts that are null or have no
    letter, and all texts without a model, are ``und`` with a score of 0."""

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, limit=1 << 20):
            documents = batch.column("text").to_pylist()
            found = model.predict(documents) if model else [(UNDETERMINED, 0.0)] * len(documents)
            yield pa.record_batch([batch.column("doc_id"), pa.array([f[0] for f in found]),
                                   pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return texts(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def in_some_language(docs: DataFrame, model: ByteLanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose text the model gives a language. Without a model,
    those whose text has a letter."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, limit=1 << 20):
            documents = [text or "" for text in batch.column("text").to_pylist()]
            kept = [language != UNDETERMINED for language, _ in model.predict(documents)] if model else list(map(has_letter, documents))
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
