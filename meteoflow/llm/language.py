"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weighted, hashed counts of the character n-grams of their words.
The weights are trained with follow-the-regularised-leader and elastic-net penalties,
which leave most of them at zero. A temperature, fitted on rows kept apart from the
training, turns the model's outputs into calibrated probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.calibration import fit_temperature, softmax
from meteoflow.llm.work import bounded_sample, fit_in_task, released

UNDETERMINED = "und"
FEATURES = 2**14
GRAMS = (1, 2, 3)
# Bounds of the labelled sample that the model is trained on.
TRAINING_ROWS, TRAINING_CHARS = 4_000, 12_000_000
# Rows of the sample that only set the temperature: one in so many.
CALIBRATION_SHARE = 5
EPOCHS = 3
# Learning rate and penalties of follow-the-regularised-leader.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.02

_LETTER = regex.compile(r"\p{L}")
_GAPS = re.compile(r"[\W\d_]+")


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of ``text`` and their counts; letters only, words apart."""
    letters = np.frombuffer(f" {_GAPS.sub(' ', text.lower())} ".encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    hashed = np.zeros(len(letters), np.uint32)
    for size in range(1, max(GRAMS) + 1):
        if len(letters) < size:
            break
        hashed = (hashed[: len(letters) - size + 1] + letters[size - 1 :]) * np.uint32(2654435761)
        if size in GRAMS:
            counts += np.bincount((hashed ^ np.uint32(size * 0x1E3779B1)) >> np.uint32(18), minlength=FEATURES)
    at = np.flatnonzero(counts)
    return at.astype(np.uint16), counts[at].astype(np.uint32)


@dataclass
class LanguageModel:
    """A trained model: languages, inverse document frequencies, weights, temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and values of the TF-IDF features, scaled to unit length."""
        values = (1 + np.log(counts)) * self.idf[at]
        return at, (values / max(np.linalg.norm(values), 1e-9)).astype(np.float32)

    def outputs(self, text: str) -> np.ndarray:
        at, values = self.vector(*gram_counts(text))
        return values @ self.weights[at]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; undetermined if there is no letter or no known language."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        chances = softmax(self.outputs(text)[None] / self.temperature)[0]
        return self.languages[best := int(chances.argmax())], float(chances[best])


def train(rows: pd.DataFrame) -> LanguageModel:
    """Train on the columns ``text`` and ``lang``. Without rows the model knows no language."""
    if rows.empty:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)))
    rows = rows.sort_values(["text", "lang"], ignore_index=True).sample(frac=1, random_state=5)
    languages = sorted(rows["lang"].unique())
    target = np.array([languages.index(x) for x in rows["lang"]])
    vectors = [gram_counts(text) for text in rows["text"]]
    texts_with = np.zeros(FEATURES, np.int64)
    for at, _ in vectors:
        texts_with[at] += 1
    idf = np.log((1 + len(vectors)) / (1 + texts_with)) + 1
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    for i, counts in enumerate(vectors):  # in place, so that each text is held once
        vectors[i] = model.vector(*counts)
    kept_apart = np.arange(len(rows)) % CALIBRATION_SHARE == 0
    if kept_apart.all():
        kept_apart[:] = False
    gradients, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(EPOCHS):
        for i in np.flatnonzero(~kept_apart):
            at, values = vectors[i]
            z, n = gradients[at], squares[at]
            w = np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))
            error = softmax((values @ w)[None])[0]
            error[target[i]] -= 1
            g = values[:, None] * error
            gradients[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / ALPHA * w
            squares[at] += g * g
    model.weights = np.where(
        np.abs(gradients) <= L1, 0, (np.sign(gradients) * L1 - gradients) / ((BETA + np.sqrt(squares)) / ALPHA + L2)
    )
    checked = np.flatnonzero(kept_apart)
    if len(checked):
        outputs = np.stack([vectors[i][1] @ model.weights[vectors[i][0]] for i in checked])
        model.temperature = fit_temperature(outputs, target[checked])
    return model


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Train on an even, bounded sample of the rows that have both a text and a language."""
    rows = labelled.where(F.col(lang).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")
    )
    sample = bounded_sample(rows, "key", "text", TRAINING_ROWS, TRAINING_CHARS)
    return fit_in_task(sample.where("text is not null").drop("key"), train)


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (its probability).

    Texts that are null or have no letter are ``und`` with score 0. Repeated rows are
    predicted alike, and an empty table gives an empty result.
    """
    model_on_workers = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = model_on_workers.value.predict
        for batch in batches:
            found = [predict(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}
            )

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        released(run), f"doc_id {id_type}, lang_pred string, score double"
    )
