"""Text quality from word vectors of random indexing and a small calibrated network.

Words are hashed to a fixed number of entries. Each entry has a sparse random index vector, and its context vector adds up
the index vectors of its neighbours over the whole corpus. A document is the mean of its words' vectors, with measures of
how much it repeats itself; a two-layer network turns that into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.shared import add_blocks, append_columns, blocks

ENTRIES = 4096
WIDTH = 64
REACH = (-2, -1, 1, 2)
HIDDEN = 24
TRAIN_ROWS = 20_000
LEAST_SCORE = 0.3
TOKENS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")

_random = np.random.default_rng(11)
AXES = _random.integers(0, WIDTH, (ENTRIES, 2))
SIGNS = _random.choice([-1.0, 1.0], (ENTRIES, 2))
#: Entry 0 stands between documents and has no vector.
SIGNS[0] = 0


class Model(NamedTuple):
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float


def word_entries() -> Callable[[str | None], np.ndarray]:
    """Function from a text to its words' entries; upper-case words and runs of signs have entries of their own."""
    known: dict[str, int] = {}

    def entries(text: str | None) -> np.ndarray:
        words = TOKENS.findall(text or "")
        if len(known) > 500_000:
            known.clear()
        for w in set(words).difference(known):
            shape = "0" if w[0].isdigit() else "A" if len(w) > 1 and w.isupper() else w.lower()
            known[w] = 1 + crc32(shape.encode("utf-8", "replace")) % (ENTRIES - 1)
        return np.fromiter(map(known.__getitem__, words), "i4", len(words))

    return entries


def context_vectors(docs: DataFrame) -> np.ndarray:
    """One row an entry: the normalised sum of its neighbours' index vectors in all documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries, total, gap = word_entries(), np.zeros(ENTRIES * WIDTH), np.zeros(2, "i4")
        for frame in frames:
            for at in range(0, len(frame), 500):
                ids = np.concatenate([x for t in frame["text"].iloc[at : at + 500] for x in (entries(t), gap)])
                for step in REACH:
                    near = np.roll(ids, -step)
                    for k in range(AXES.shape[1]):
                        total += np.bincount(ids * WIDTH + AXES[near, k], SIGNS[near, k], ENTRIES * WIDTH)
        total[:WIDTH] = 0
        yield blocks(total)

    sums = add_blocks(docs.select("text").mapInPandas(count, "block int, counts binary"), ENTRIES * WIDTH)
    vectors = sums.reshape(ENTRIES, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype("f4")


def pooled(vectors: np.ndarray) -> Callable[[list[str | None]], np.ndarray]:
    """Function from texts to their features: mean index and context vector, repetition and length."""
    entries = word_entries()
    index = np.zeros((ENTRIES, WIDTH), "f4")
    for k in range(AXES.shape[1]):
        np.add.at(index, (np.arange(ENTRIES), AXES[:, k]), SIGNS[:, k])
    both = np.hstack([index, vectors])

    def features(texts: list[str | None]) -> np.ndarray:
        rows = []
        for at in range(0, len(texts), 250):
            found = [entries(t) for t in texts[at : at + 250]]
            share = np.stack([np.bincount(x, minlength=ENTRIES) / max(len(x), 1) for x in found]).astype("f4")
            again = [[(x[d:] == x[:-d]).mean() if len(x) > d else 0 for d in (1, 2)] for x in found]
            size = np.log1p([[len(x)] for x in found])
            rows.append(np.hstack([share @ both, np.sqrt((share**2).sum(1, keepdims=True)), again, size]))
        return np.concatenate(rows)

    return features


def _probability(model: Model, features: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = model.layers
    hidden = np.tanh((features - model.mean) / model.scale @ w1 + b1)
    return 1 / (1 + np.exp(-np.clip((hidden @ w2 + b2) / model.temperature, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, seed: int = 5) -> Model:
    """Model of ``labels(doc_id, quality)``, 1 for good; pass only rows that it may learn from.

    Word vectors use all documents. The network learns from at most ``TRAIN_ROWS`` labelled documents, chosen by a hash of
    the id; a fifth of them sets the temperature. Without labels of both kinds every document scores alike.
    """
    vectors = context_vectors(docs)
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def make() -> Callable[[list[str | None]], list[pa.Array]]:
        features = pooled(vectors)
        return lambda texts: [pa.array(list(features(texts)), pa.list_(pa.float64()))]

    rows = append_columns(texts, ["doc_id", "quality"], "features array<double>", make).toPandas().sort_values("doc_id")
    width = 2 * WIDTH + 4
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, width))
    y = rows["quality"].to_numpy("f8")
    if len(set(y)) < 2:
        flat = [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array(8.0 * (y.mean() if len(y) else 1) - 4)]
        return Model(vectors, np.zeros(width), np.ones(width), flat, 1.0)
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    test, train = order[: len(x) // 5], order[len(x) // 5 :]
    mean, scale = x[train].mean(0), x[train].std(0) + 1e-3
    z = (x - mean) / scale
    layers = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, 1501):
        some = random.choice(train, min(256, len(train)), replace=False)
        w1, b1, w2, b2 = layers
        hidden = np.tanh(z[some] @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[some]) / len(some)
        back = error[:, None] * w2 * (1 - hidden**2)
        slopes = [z[some].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum()]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            layers[k] = layers[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    model = Model(vectors, mean, scale, layers, 1.0)

    def loss(temperature: float) -> float:
        p = np.clip(_probability(model._replace(temperature=temperature), x[test]), 1e-9, 1 - 1e-9)
        return -(y[test] * np.log(p) + (1 - y[test]) * np.log(1 - p)).mean()

    return model._replace(temperature=float(min(np.geomspace(0.5, 8, 40), key=loss)) if len(test) else 1.0)


def score(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with ``score``, 0 to 1, the probability of good quality.

    Null and empty texts are scored as texts without words. A column named ``score`` is replaced.
    """

    def make() -> Callable[[list[str | None]], list[pa.Array]]:
        features = pooled(model.vectors)
        return lambda texts: [pa.array(_probability(model, features(texts)))]

    return append_columns(docs, keep, "score double", make)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least ``LEAST_SCORE`` by a model of ``labels``."""
    scored = score(docs, fit(docs, labels), docs.columns)
    return scored.where(F.col("score") >= LEAST_SCORE).select(docs.columns)
