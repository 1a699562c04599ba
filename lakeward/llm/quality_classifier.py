"""Quality classifier: random-indexing word vectors and a small neural network.

Every word owns a sparse random index vector; its context vector is the sum of
the index vectors of the words around it, over the whole corpus. A document is
the mean, the spread and the neighbour product of its words' vectors. A network
of two layers learns labels from them, and a temperature fitted on labels kept
aside makes its scores usable as probabilities.

Words share a fixed number of hash buckets, so vectors and network have the
same size for any corpus and may be broadcast. Null and blank texts have no
words, get the features of an average word, and a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.words import WordHashes, mix


ACCEPT = 0.7  # least score of a text worth keeping
SLICE_TEXTS = 256  # texts whose word vectors are in memory together


@dataclass(frozen=True)
class Settings:
    """Sizes of the model; ``train_rows`` bounds the labelled documents that the network is fitted on."""

    buckets: int = 1 << 15
    dims: int = 24
    window: int = 2
    hidden: int = 32
    train_rows: int = 40_000
    epochs: int = 30
    seed: int = 11


@dataclass
class Model:
    vectors: np.ndarray  # buckets x dims
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    mean: np.ndarray
    scale: np.ndarray
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum((features - self.mean) / self.scale @ self.first + self.first_bias, 0)
        return hidden @ self.second + self.second_bias

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))


def _word_buckets(texts: pa.Array, hashes: WordHashes, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of a batch: bucket of every word in order, and the number of words of each text."""
    for first in range(0, len(texts), SLICE_TEXTS):
        words = [hashes.of((t.as_py() or b"").split()) for t in texts[first : first + SLICE_TEXTS]]
        yield (np.concatenate(words) % np.uint64(buckets)).astype(np.int64), np.array([len(w) for w in words])


def index_signs(settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """The two places and signs of each bucket's random index vector."""
    draw = mix(np.arange(settings.buckets, dtype=np.uint64) + np.uint64(settings.seed))
    places = np.stack([draw % np.uint64(settings.dims), (draw >> np.uint64(20)) % np.uint64(settings.dims)])
    signs = np.stack([(draw >> np.uint64(k) & np.uint64(1)).astype(np.int64) * 2 - 1 for k in (40, 41)])
    return places.astype(np.int64), signs


def context_sums(text: Column, docs: DataFrame, settings: Settings) -> DataFrame:
    """Context vectors of all buckets that occur: ``bucket, v0 .. vN`` summed over every text."""
    dims = [f"v{k}" for k in range(settings.dims)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_signs(settings)
        sums = np.zeros(settings.buckets * settings.dims)
        hashes = WordHashes()
        slices = (part for batch in batches for part in _word_buckets(batch.column(0), hashes, settings.buckets))
        for words, sizes in slices:
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            for gap in range(1, settings.window + 1):
                near = text_of[gap:] == text_of[:-gap]
                left, right = words[:-gap][near], words[gap:][near]
                for a, b in ((left, right), (right, left)):
                    for place, sign in zip(places, signs, strict=True):
                        np.add.at(sums, a * settings.dims + place[b], sign[b])
        table = sums.reshape(settings.buckets, settings.dims).astype(np.int64)
        seen = np.flatnonzero(table.any(axis=1))
        columns = [pa.array(seen, pa.int64()), *(pa.array(table[seen, k]) for k in range(settings.dims))]
        yield pa.record_batch(columns, names=["bucket", *dims])

    schema = ", ".join(["bucket long", *(f"{d} long" for d in dims)])
    parts = docs.select(text.cast("binary").alias("text")).mapInArrow(partial, schema)
    return parts.groupBy("bucket").agg(*(F.sum(d).alias(d) for d in dims))


def word_vectors(text: Column, docs: DataFrame, settings: Settings) -> np.ndarray:
    """Unit-length context vectors, centred so that the commonest neighbours don't dominate."""
    vectors = np.zeros((settings.buckets, settings.dims))
    for row in context_sums(text, docs, settings).toLocalIterator():
        vectors[row[0]] = row[1:]
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors / np.maximum(lengths, 1)
    seen = lengths[:, 0] > 0
    if seen.any():
        vectors[seen] -= vectors[seen].mean(axis=0)
    return vectors.astype(np.float32)


def pool(vectors: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text: mean, standard deviation and mean product with the next word, per dimension."""
    dims = vectors.shape[1]
    out = np.zeros((len(sizes), 3 * dims))
    filled = np.flatnonzero(sizes)
    if len(filled):
        starts = (np.cumsum(sizes) - sizes)[filled]
        count = sizes[filled, None]
        taken = vectors[words]
        mean = np.add.reduceat(taken, starts, axis=0) / count
        square = np.add.reduceat(taken * taken, starts, axis=0) / count
        pairs = taken * np.roll(taken, -1, axis=0)
        pairs[starts + sizes[filled] - 1] = 0
        out[filled, :dims] = mean
        out[filled, dims : 2 * dims] = np.sqrt(np.maximum(square - mean * mean, 0))
        out[filled, 2 * dims :] = np.add.reduceat(pairs, starts, axis=0) / count
    return out


def fit_network(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray, settings: Settings) -> Model:
    """Train by Adam on four fifths of the rows; fit the temperature on the rest."""
    rng = np.random.default_rng(settings.seed)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x, y = (features - mean) / scale, labels.astype(float)
    order = rng.permutation(len(y))
    aside, train = order[: len(y) // 5], order[len(y) // 5 :]
    weights = [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], settings.hidden)),
        np.zeros(settings.hidden),
        rng.normal(0, np.sqrt(1 / settings.hidden), settings.hidden),
        np.zeros(1),
    ]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(settings.epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            if not len(rows):
                continue
            hidden = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -40, 40))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model = Model(vectors, weights[0], weights[1], weights[2], float(weights[3][0]), mean, scale, 1.0)
    if len(aside):
        logits, truth = model.logits(features[aside]), y[aside]
        choices = np.geomspace(0.25, 16, 61)
        losses = [np.mean(np.logaddexp(0, logits / t) - truth * logits / t) for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model


def pooled_features(spark: SparkSession, text: Column, vectors: np.ndarray) -> Column:
    """The pooled vectors of each text as ``array<float>``."""
    shared = spark.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            parts = [pool(shared.value, *part) for part in _word_buckets(texts, hashes, len(shared.value))]
            yield pa.array([row for part in parts for row in part.astype(np.float32)], pa.list_(pa.float32()))

    return features(text.cast("binary"))


def fit(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text", settings: Settings = Settings()) -> Model:
    """Learn word vectors from all ``docs`` and the network from labelled ones.

    ``labels`` holds ``key`` and ``label`` (0 or 1). At most ``train_rows`` of its
    rows, drawn by a hash of the key, take part; rows with a null in either
    column don't. Without any label every score is 0.5.
    """
    spark = docs.sparkSession
    vectors = word_vectors(F.col(text), docs, settings)
    drawn = (
        labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("_key"), "_key", "_label")
        .limit(settings.train_rows)
    )
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    known = texts.join(F.broadcast(drawn), "_key")  # at most train_rows rows
    rows = known.select("_label", pooled_features(spark, F.col("_text"), vectors).alias("f")).toArrow()
    if not rows.num_rows:
        flat = np.zeros(3 * settings.dims)
        return Model(vectors, np.zeros((len(flat), 1)), np.zeros(1), np.zeros(1), 0.0, flat, flat + 1, 1.0)
    features = np.array(rows.column("f").combine_chunks().flatten()).reshape(rows.num_rows, -1).astype(float)
    return fit_network(features, np.array(rows.column("_label")), vectors, settings)


def score(spark: SparkSession, text: Column, model: Model) -> Column:
    """Probability (double) that a text is labelled 1."""
    fields = spark.sparkContext.broadcast(vars(model))  # plain arrays, which workers read without this package

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, model = WordHashes(), Model(**fields.value)
        for texts in batches:
            parts = _word_buckets(texts, hashes, len(model.vectors))
            scores = [model.scores(pool(model.vectors, *part)) for part in parts]
            yield pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())

    return probability(text.cast("binary"))
