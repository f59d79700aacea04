"""Topics of documents: groups with a similar vocabulary, learned from all of them.

Every text becomes a short vector: each word adds or subtracts one at a place
that its hash names, and the result is scaled to length 1.  The directions in
which languages differ are taken out, for else each group would be a language.
K-means over what is left gives the topics.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.batches import with_computed
from kilowatch.llm.storage import stored
from kilowatch.llm.words import shingle_hashes, word_bytes

PLACES = 64
#: Languages, by number of documents, whose differences are taken out.
LANGUAGES = 8
PIECE = 1 << 20


def sketches(texts: list[str]) -> np.ndarray:
    """One vector of length 1 per text; zeros for a text without words."""
    found = np.zeros((len(texts), PLACES))
    data = [word_bytes(text) for text in texts]
    low = 0
    while low < len(data):  # some texts at a time, to bound the memory for their words
        high, size = low + 1, len(data[low])
        while high < len(data) and size + len(data[high]) <= PIECE:
            size += len(data[high])
            high += 1
        hashes, bounds = shingle_hashes(data[low:high], 1)
        place = np.repeat(np.arange(high - low), np.diff(bounds)) * PLACES + (hashes % np.uint64(PLACES)).astype(np.int64)
        sign = 1.0 - 2.0 * (hashes >> np.uint64(63)).astype(float)
        found[low:high] = np.bincount(place, sign, (high - low) * PLACES).reshape(-1, PLACES)
        low = high
    length = np.sqrt((found * found).sum(axis=1, keepdims=True))
    return np.divide(found, length, out=found, where=length > 0)


@dataclass(frozen=True)
class Topics:
    """``shared`` has a row for each direction taken out, ``centres`` one for each topic."""

    shared: np.ndarray
    centres: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest topic of every sketch, from 0; -1 for zeros."""
        if not len(self.centres):
            return np.full(len(vectors), -1)
        own = vectors - vectors @ self.shared.T @ self.shared
        nearest = ((self.centres ** 2).sum(axis=1) - 2 * own @ self.centres.T).argmin(axis=1)
        return np.where(vectors.any(axis=1), nearest, -1)


def fit_topics(documents: DataFrame, topics: int = 8, seed: int = 42) -> Topics:
    """Learn ``topics`` groups, at least 2, from the columns text and lang of all documents.

    Texts without words, null ones included, teach nothing; where no text has
    any, there are no topics.  A null lang is a language of its own.
    """
    def prepare() -> Callable[[list[str]], pa.Array]:
        return lambda texts: pa.array(list(sketches(texts).astype(np.float32)), pa.list_(pa.float32()))

    known = stored(with_computed(documents.select("text", "lang"), "text", "sketch", "array<float>", prepare)
                   .where(F.exists("sketch", lambda x: x != 0)), "text-sketches")
    known = known.withColumn("vector", array_to_vector("sketch"))
    means = (known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), Summarizer.mean(F.col("vector")).alias("mean"))
             .orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect())
    if not means:
        return Topics(np.zeros((0, PLACES)), np.zeros((0, PLACES)))
    _, sizes, directions = np.linalg.svd(np.stack([row["mean"].toArray() for row in means]), full_matrices=False)
    shared = directions[sizes > 1e-6]
    rest = np.eye(PLACES) - shared.T @ shared

    def take_out(batches):
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy().reshape(-1, PLACES) @ rest
            yield pa.RecordBatch.from_arrays([pa.array(list(vectors), pa.list_(pa.float64()))], names=["own"])

    own = known.select("sketch").mapInArrow(take_out, "own array<double>").select(array_to_vector("own").alias("features"))
    # the solver by rows can do with fewer different texts than topics
    model = KMeans(k=topics, seed=seed, maxIter=10, solver="row").fit(own)
    return Topics(shared, np.stack(model.clusterCenters()))


def with_topics(documents: DataFrame, topics: Topics, result: str = "topic") -> DataFrame:
    """``documents`` with the number of each text's topic as text in ``result``; null for texts without words.

    An existing column ``result`` is replaced.
    """
    def prepare() -> Callable[[list[str]], pa.Array]:
        return lambda texts: pa.array([str(topic) if topic >= 0 else None for topic in topics.of(sketches(texts))], pa.string())

    return with_computed(documents, "text", result, "string", prepare, keep=True).select(
        *[name for name in documents.columns if name != result], result)
