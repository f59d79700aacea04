"""Quality scores from compression with dictionaries of good and bad text.

A text that resembles good writing compresses better with a zstandard
dictionary built from good documents than with one built from bad documents.
The difference of the two compressed sizes, normalised by the larger one,
and the compression ratio enter a logistic curve fitted on labelled
documents, which turns them into the probability of label 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.batches import with_computed
from kilowatch.llm.storage import stored

DICTIONARY_BYTES = 262_144
PASSAGE_CHARS = 2_000
PIECE_BYTES = 32_768
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of the two classes, and the logistic curve over the features.

    ``weights`` is None where the labelled sample holds one class only; every
    score is then ``prior``.
    """

    good: bytes
    bad: bytes
    weights: tuple[float, ...] | None
    prior: float


def _dictionary(passages: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, passages).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"".join(passages)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data is not None:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                    write_dict_id=False, write_checksum=False)


def _size(raw: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Compressed size in pieces, as the dictionary helps only near the beginning of what is compressed."""
    return sum(len(compressor.compress(raw[i:i + PIECE_BYTES])) for i in range(0, max(len(raw), 1), PIECE_BYTES))


def _features(texts: Iterable[str], good, bad) -> np.ndarray:
    """Per text: constant, normalised size difference, compression ratio, their squares and product."""
    sizes = np.array([(_size(raw, good), _size(raw, bad), len(raw))
                      for raw in (text.encode("utf-8") for text in texts)],
                     dtype=float).reshape(-1, 3)
    difference = (sizes[:, 1] - sizes[:, 0]) / sizes[:, :2].max(axis=1, initial=1)
    ratio = sizes[:, 0] / (sizes[:, 2] + 20)
    return np.stack([np.ones(len(sizes)), difference, ratio,
                     difference ** 2, ratio ** 2, difference * ratio], axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Regularised logistic regression by damped Newton steps on standardised columns."""
    mean, spread = x.mean(axis=0), x.std(axis=0)
    mean[0], spread[0] = 0, 1
    spread[spread == 0] = 1
    z = (x - mean) / spread
    penalty = np.full(z.shape[1], 0.1)
    penalty[0] = 1e-6

    def loss(w):
        margin = z @ w
        return np.logaddexp(0, margin).sum() - margin @ y + (penalty * w * w).sum() / 2

    w = np.zeros(z.shape[1])
    for _ in range(100):
        p = _logistic(z @ w)
        slope = z.T @ (p - y) + penalty * w
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), slope)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    raw = w / spread
    raw[0] = w[0] - (w[1:] * mean[1:] / spread[1:]).sum()
    return tuple(raw.tolist())


def fit_quality_model(documents: DataFrame, labels: DataFrame, dictionary_documents: int = 2_000,
                      calibration_documents: int = 8_000) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``documents`` (doc_id, text).

    The fit uses a bounded sample, chosen by a hash of doc_id: at most
    ``dictionary_documents`` documents of each class, of which as many
    passages of 2,000 characters enter the dictionaries, and at most
    ``calibration_documents`` other documents for the curve.  Null ids, other
    label values and labels without a document are ignored.
    """
    order = F.xxhash64("doc_id", F.lit(17))
    known = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
             .where("doc_id is not null and quality in (0, 1)")
             .withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0))
    chosen = known.where("calibrates").orderBy(order, "doc_id").limit(calibration_documents)
    for quality in (0, 1):
        chosen = chosen.unionByName(
            known.where(~F.col("calibrates") & (F.col("quality") == quality))
            .orderBy(order, "doc_id").limit(dictionary_documents))
    sample = stored(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                    .join(F.broadcast(chosen), "doc_id"), "quality-sample")

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"passage": [text[i:i + PASSAGE_CHARS] for text in batch["text"]
                                            for i in range(0, len(text), PASSAGE_CHARS)]}, dtype=object)

    def dictionary(quality: int) -> bytes:
        rows = (sample.where(~F.col("calibrates") & (F.col("quality") == quality)).select("text")
                .mapInPandas(passages, "passage string")
                .orderBy(F.xxhash64("passage"), "passage").limit(dictionary_documents).collect())
        return _dictionary([row.passage.encode("utf-8") for row in rows])

    good, bad = dictionary(1), dictionary(0)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_good, by_bad = _compressor(good), _compressor(bad)
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"],
                                "x": list(_features(batch["text"], by_good, by_bad))})

    rows = (sample.where("calibrates").select("text", "quality")
            .mapInPandas(measured, "quality int, x array<double>").collect())
    y = np.array([row.quality for row in rows], dtype=float)
    prior = float(y.mean()) if len(y) else 0.5
    if not good or not bad or prior in (0.0, 1.0) or not len(y):
        return QualityModel(good, bad, None, prior)
    return QualityModel(good, bad, _fit_curve(np.array([row.x for row in rows]), y), prior)


def with_quality(documents: DataFrame, model: QualityModel, keep_text: bool = False) -> DataFrame:
    """``documents`` with score, the probability that their text has quality label 1.

    Null counts as empty text.  The text itself goes unless ``keep_text`` is set.
    """

    def prepare():
        good, bad = _compressor(model.good), _compressor(model.bad)

        def score(texts: list[str]) -> pa.Array:
            if model.weights is None:
                return pa.array(np.full(len(texts), model.prior))
            return pa.array(_logistic(_features(texts, good, bad) @ np.array(model.weights)))

        return score

    return with_computed(documents, "text", "score", "double", prepare, keep_text)
