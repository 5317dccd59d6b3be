"""Quality classifier: random-indexing word vectors and a small neural network.

Each word of the training texts gets a random index vector; a word's own vector is the
sum of the index vectors of its neighbours. A text is the mean and the spread of its
words' vectors. Index vectors are nearly orthogonal, so how alike neighbouring words and
all words of a text are is simply how often they are the same word; both shares are
pooled as well. A two-layer network scores the pooled vector, and a temperature fitted on
rows kept apart from the training calibrates its probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.calibration import fit_temperature
from meteoflow.llm.work import bounded_sample, fit_in_task, released, thinned

# Bounds of the labelled sample that the model is trained on.
TRAINING_ROWS, TRAINING_CHARS = 6_000, 16_000_000
# Rows of the sample that only set the temperature: one in so many.
CALIBRATION_SHARE = 5
VOCABULARY, SIZE, WINDOW = 8_192, 24, 2
HIDDEN, EPOCHS, BATCH, RATE = 24, 60, 64, 0.01
# Pairs of neighbouring words whose vectors are added up at a time.
PAIRS_AT_ONCE = 50_000
# Words whose place in the vocabulary is kept in a worker before it starts afresh.
KEPT_WORDS = 200_000

_UPPER, _LOWER, _DIGIT = re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), re.compile(r"[^\W\d_A-Z]+"), re.compile(r"\d+")


def shape(word: str) -> str:
    """Form of a word that stands for rare words: runs of capitals, small letters and digits."""
    return _DIGIT.sub("0", _LOWER.sub("a", _UPPER.sub("A", word)))[:12]


class Vocabulary(dict):
    """Number of each word: its own if it was frequent in training, else that of its shape."""

    def __init__(self, words: dict[str, int]):
        super().__init__(words)
        self.words = words

    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.restart()
        self[word] = number = self.words.get(f"\0{shape(word)}", 0)
        return number

    def restart(self) -> None:
        """Forget the rare words met so far."""
        self.clear()
        self.update(self.words)

    def __reduce__(self):
        return Vocabulary, (self.words,)


def learn_vocabulary(texts: Iterable[list[str]]) -> Vocabulary:
    """The most frequent words and shapes; 0 is any other word."""
    counts = Counter(word for words in texts for word in words)
    shapes: Counter = Counter()
    for word, n in counts.items():
        shapes[f"\0{shape(word)}"] += n
    ranked = sorted((counts + shapes).items(), key=lambda x: (-x[1], x[0]))
    return Vocabulary({word: i for i, (word, _) in enumerate(ranked[: VOCABULARY - 1], start=1)})


def word_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """Vectors of all vocabulary numbers by random indexing, scaled to unit length."""
    index = np.random.default_rng(3).choice([-1.0, 0.0, 1.0], (VOCABULARY, SIZE), p=[0.15, 0.7, 0.15])
    # Texts are joined with gaps, so that no word has neighbours in another text.
    gap = np.full(WINDOW, -1, np.int32)
    stream = np.concatenate([x for text in texts for x in (text, gap)]) if texts else gap
    context = np.zeros((VOCABULARY, SIZE))
    for step in range(1, WINDOW + 1):
        left, right = stream[:-step], stream[step:]
        both = (left >= 0) & (right >= 0)
        left, right = left[both], right[both]
        pairs, counts = np.unique(np.concatenate([left * VOCABULARY + right, right * VOCABULARY + left]), return_counts=True)
        starts = np.flatnonzero(np.diff(pairs // VOCABULARY, prepend=-1))
        # Each part ends with the last pair of a word; all pairs at once would need much memory.
        cuts = starts[np.flatnonzero(np.diff(starts // PAIRS_AT_ONCE, prepend=-1))]
        for start, end in pairwise([*cuts, len(pairs)]):
            word, neighbour = np.divmod(pairs[start:end], VOCABULARY)
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            context[word[firsts]] += np.add.reduceat(index[neighbour] * np.log1p(counts[start:end])[:, None], firsts)
    return (context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class QualityModel:
    """Word numbers and vectors, network layers, input scale and temperature."""

    vocabulary: Vocabulary
    vectors: np.ndarray
    scale: tuple[np.ndarray, np.ndarray] | None = None
    layers: tuple[np.ndarray, ...] = ()
    temperature: float = 1.0

    def pooled(self, words: list[str]) -> np.ndarray:
        """Pooled vector of a text given as words."""
        if not words:
            return np.zeros(2 * SIZE + 3, np.float32)
        vectors = self.vectors[np.fromiter(map(self.vocabulary.__getitem__, words), np.int64, len(words))]
        repeats = sum(map(eq, words, words[1:])) / len(words)
        variety = len(set(words)) / len(words)
        return np.concatenate([vectors.mean(0), vectors.std(0), [repeats, variety, np.log(len(words))]])

    def outputs(self, pooled: np.ndarray) -> np.ndarray:
        """Network outputs (log odds of good quality) for rows of pooled vectors."""
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.scale[0]) / self.scale[1] @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality of each text."""
        pooled = np.stack([self.pooled((text or "").split()) for text in texts])
        return 1 / (1 + np.exp(np.clip(-self.outputs(pooled) / self.temperature, -50, 50)))


def train(rows: pd.DataFrame) -> QualityModel:
    """Train on the columns ``text`` and ``quality``. Without rows every text scores 0.5.

    Texts are split anew at each step: all their words at once take many times their memory.
    """
    if rows.empty:
        rows = pd.DataFrame({"text": pd.Series([], dtype=str), "quality": pd.Series([], dtype=int)})
    rows = rows.sort_values(["text", "quality"], ignore_index=True)
    texts = rows["text"]
    vocabulary = learn_vocabulary(text.split() for text in texts)
    numbers = [np.array([vocabulary[w] for w in text.split()], np.int32) for text in texts]
    model = QualityModel(vocabulary, word_vectors(numbers))
    del numbers
    target = rows["quality"].to_numpy(float)
    inputs = np.stack([model.pooled(t.split()) for t in texts]) if len(texts) else np.zeros((0, 2 * SIZE + 3))
    width = 2 * SIZE + 3
    model.scale = (inputs.mean(0), inputs.std(0) + 1e-3) if len(texts) else (np.zeros(width), np.ones(width))
    draw = np.random.default_rng(7)
    layers = [draw.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    model.layers = tuple(layers)
    order = draw.permutation(len(texts))
    checked, learned = order[:: CALIBRATION_SHARE], np.delete(order, np.s_[:: CALIBRATION_SHARE])
    inputs_scaled = (inputs - model.scale[0]) / model.scale[1]
    first, second, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(EPOCHS):
        draw.shuffle(learned)
        for at in range(0, len(learned), BATCH):
            part, step = learned[at : at + BATCH], step + 1
            x = inputs_scaled[part]
            hidden = np.tanh(x @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(np.clip(-(hidden @ layers[2] + layers[3]), -50, 50))) - target[part]) / len(part)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            slopes = [x.T @ back + 1e-3 * layers[0], back.sum(0), hidden.T @ error + 1e-3 * layers[2], error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):  # Adam
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] -= RATE * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(checked):
        outputs = model.outputs(inputs[checked])
        model.temperature = fit_temperature(np.stack([0 * outputs, outputs], 1), target[checked].astype(int))
    return model


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality"
) -> QualityModel:
    """Train on an even, bounded sample of the documents that ``labels`` marks as 0 or 1.

    Null texts count as empty.
    """
    marks = labels.where(F.col(quality).isin(0, 1)).select(F.col(doc_id).alias("key"), F.col(quality).alias("quality"))
    marks = thinned(marks, "key", TRAINING_ROWS / max(marks.count(), 1))
    texts = docs.select(F.col(doc_id).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # The marks are few now, so the texts stay where they are.
    sample = bounded_sample(texts.join(F.broadcast(marks), "key"), "key", "text", 2 * TRAINING_ROWS, TRAINING_CHARS)
    return fit_in_task(sample.drop("key"), train)


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score of every whole text: ``doc_id`` and ``score`` (probability of good quality).

    Null texts count as empty and get a score too. Repeated rows are scored alike, and an
    empty table gives an empty result.
    """
    model_on_workers = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model_on_workers.value.scores(list(batch["text"]))})
        model_on_workers.value.vocabulary.restart()

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        released(run), f"doc_id {id_type}, score double"
    )
