"""A quality classifier on random-indexing word vectors.

Random indexing gives every token a fixed sparse random vector; a token's word
vector is the sum of its neighbours' over the whole corpus.  A document is the
mean of its tokens' vectors, and a two-layer network in numpy, with a
temperature that calibrates its probabilities, scores it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged

TOKEN = re.compile(r"\w+|[^\w\s]+")


@dataclass(frozen=True)
class Space:
    """Size of the vector space: token buckets, dimensions, non-zeros per index vector."""

    buckets: int = 8192
    dims: int = 32
    nonzero: int = 4

    def index_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and signs of the non-zeros of every bucket's index vector."""
        rng = np.random.default_rng(7)
        places = rng.permuted(np.tile(np.arange(self.dims), (self.buckets, 1)), axis=1)[:, :self.nonzero]
        return places, rng.choice([-1.0, 1.0], (self.buckets, self.nonzero))


class Buckets(dict):
    """Bucket of each token, computed once per task and kept up to a bound."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, token: str) -> int:
        if len(self) > 50_000:
            self.clear()
        self[token] = value = xxhash.xxh3_64_intdigest(token) % self.buckets
        return value

    def of(self, text: str) -> np.ndarray:
        tokens = TOKEN.findall(text)
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def word_vectors(texts: DataFrame, space: Space) -> np.ndarray:
    """Unit word vectors of all buckets, from every text of the corpus."""
    names = [f"v{i}" for i in range(space.dims)]

    def run(frames):
        places, signs = space.index_vectors()
        buckets, total = Buckets(space.buckets), np.zeros((space.buckets, space.dims))
        for frame in frames:
            for text in frame["text"]:
                b = buckets.of(text)
                for word, near in ((b[:-1], b[1:]), (b[1:], b[:-1])):
                    at = (word[:, None] * space.dims + places[near]).ravel()
                    if len(at) < total.size // 4:
                        np.add.at(total.reshape(-1), at, signs[near].ravel())
                    else:
                        total += np.bincount(at, signs[near].ravel(), total.size).reshape(total.shape)
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(total[used], columns=names).assign(bucket=used)

    parts = texts.select("text").mapInPandas(run, ", ".join(f"{n} double" for n in names) + ", bucket int")
    sums = parts.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toPandas()  # at most ``buckets`` rows
    vectors = np.zeros((space.buckets, space.dims))
    vectors[sums["bucket"]] = sums[names]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_vectors(texts: DataFrame, space: Space, vectors: np.ndarray) -> DataFrame:
    """Rows ``(doc_id, vector)``: the mean word vector of each whole text, zeros without words."""
    shared = texts.sparkSession.sparkContext.broadcast(vectors.astype(np.float32))

    def run(frames):
        buckets = Buckets(space.buckets)
        for frame in frames:
            pooled = []
            for text in frame["text"]:
                counts = np.bincount(buckets.of(text), minlength=0)
                used = np.flatnonzero(counts)
                pooled.append(counts[used] @ shared.value[used] / max(1, counts.sum()))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "vector": pooled})

    return texts.mapInPandas(run, "doc_id long, vector array<double>")


@dataclass
class Network:
    """Two layers, the scaling of their input, and the temperature of their output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60) -> Network:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(x))
    held, own = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x[own].mean(axis=0), x[own].std(axis=0) + 1e-6,
                  [rng.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden),
                   rng.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1)])
    moment, square, step = [0 * w for w in net.weights], [0 * w for w in net.weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(own), max(1, len(own) // 128)):
            z = (x[rows] - net.mean) / net.scale
            h = np.tanh(z @ net.weights[0] + net.weights[1])
            error = (1 / (1 + np.exp(-(h @ net.weights[2] + net.weights[3][0]))) - y[rows]) / len(rows)
            back = np.outer(error, net.weights[2]) * (1 - h * h)
            grads = [z.T @ back + 1e-4 * net.weights[0], back.sum(axis=0), h.T @ error, np.array([error.sum()])]
            step += 1
            for i, g in enumerate(grads):
                moment[i] = 0.9 * moment[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                net.weights[i] = net.weights[i] - 0.003 * (moment[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        def loss(t):
            p = np.clip(1 / (1 + np.exp(-net.logits(x[held]) / t)), 1e-9, 1 - 1e-9)
            return -(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p)).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, space: Space = Space(), max_labelled: int = 20_000) -> DataFrame:
    """Rows ``(doc_id, score)``: probability that a document is of quality 1.

    ``labels`` (``doc_id``, ``quality``) holds the rows to learn from.  At most
    ``max_labelled`` of them, chosen by a hash of their id, train the network;
    word vectors come from all of ``docs``.  Rows with a null label are not
    used.  Null and empty texts are scored as texts without words.  If only one
    label occurs, or none, every score is the mean label, or 0.5.
    """
    texts = docs.selectExpr("doc_id", "coalesce(text, '') as text")
    pooled = staged(document_vectors(texts, space, word_vectors(texts, space)), "document_vectors")
    chosen = (labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    known = pooled.join(chosen, "doc_id").orderBy("doc_id").toPandas()
    if known["quality"].nunique() < 2:
        return pooled.select("doc_id", F.lit(float(known["quality"].mean()) if len(known) else 0.5).alias("score"))
    net = fit_network(np.stack(known["vector"]), known["quality"].to_numpy())

    def run(frames):
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"doc_id": frame["doc_id"], "score": net.score(np.stack(frame["vector"]))})

    return pooled.mapInPandas(run, "doc_id long, score double")
