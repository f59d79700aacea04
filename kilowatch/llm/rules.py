"""Quality rules: counted faults of a text, and a linear model over its n-grams.

The model is a logistic regression over hashed n-grams, single words and pairs
of words, and runs of four bytes, trained on documents with quality labels.
Labelled documents that it did not see turn its output into a probability,
which is held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.batches import with_computed
from kilowatch.llm.storage import stored
from kilowatch.llm.words import shingle_hashes

#: Fixed thresholds: a text fails with fewer words, a larger percentage of repeated words, or a lower probability.
LEAST_WORDS, MOST_REPEATED_PERCENT, LEAST_PROBABILITY = 20, 30, 0.5
REPEAT_WINDOW = 8

SPACE, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
TO_SPACES = bytes(32 if byte in SPACE else byte for byte in range(256))

#: Hash buckets of each of the three kinds of n-grams.
BUCKETS = 1 << 14
STEPS = 60
GROUP_BYTES = 1 << 21

RULES = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
         "base_failed: boolean, probability: double, kept: boolean>")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES_ARROW = pa.struct([(name, pa.int64()) for name in COUNTS] + [
    ("base_failed", pa.bool_()), ("probability", pa.float64()), ("kept", pa.bool_())])


@dataclass(frozen=True)
class RulesModel:
    """Weight of every n-gram bucket, and the slope and height of the curve from their sum to a probability."""

    weights: np.ndarray
    slope: float
    height: float


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of ``texts`` by kind, and where those of each text begin, with the end last."""
    spaced = [text.translate(TO_SPACES) for text in texts]
    for size in (1, 2):
        hashes, bounds = shingle_hashes(spaced, size)
        yield (hashes % np.uint64(BUCKETS)).astype(np.int64) + (size - 1) * BUCKETS, bounds
    codes = np.frombuffer(b"".join(texts) + bytes(3), dtype=np.uint8).astype(np.uint32)
    four = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    buckets = ((four * np.uint32(2654435761)) >> np.uint32(32 - 14)).astype(np.int64) + 2 * BUCKETS
    yield buckets, np.concatenate([[0], np.cumsum([len(text) for text in texts])])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    totals = np.concatenate([[0.0], np.cumsum(values)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


def _margins(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Mean weight of the n-grams of each text, added up over the kinds."""
    return sum(_sums(weights[buckets], bounds) / np.maximum(np.diff(bounds), 1) for buckets, bounds in _ngrams(texts))


def _fit_weights(rows: np.ndarray, buckets: np.ndarray, shares: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression on entries (row, bucket, share of the row's n-grams) by Adam steps on all rows at once."""
    weights, mean, square = np.zeros(3 * BUCKETS), np.zeros(3 * BUCKETS), np.zeros(3 * BUCKETS)
    bias = float(np.log(y.mean() / (1 - y.mean())))
    for step in range(1, STEPS + 1):
        off = _logistic(bias + np.bincount(rows, shares * weights[buckets], len(y))) - y
        slope = np.bincount(buckets, shares * off[rows], len(weights)) / len(y) + 1e-8 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _fit_curve(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and height of the logistic curve from margins to probabilities, by damped Newton steps.

    The labels are drawn in a little, so that classes that are apart do not make the curve a step.
    """
    good, bad = y.sum(), len(y) - y.sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    spread = margins.std() or 1.0
    x = np.stack([margins / spread, np.ones(len(y))], axis=1)
    loss = lambda w: np.logaddexp(0, x @ w).sum() - target @ (x @ w) + 1e-3 * w @ w
    w = np.zeros(2)
    for _ in range(100):
        p = _logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 2e-3 * np.eye(2), x.T @ (p - target) + 2e-3 * w)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    return float(w[0] / spread), float(w[1])


def fit_rules(documents: DataFrame, labels: DataFrame, sample_documents: int = 4_000) -> RulesModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``documents`` (doc_id, text).

    At most ``sample_documents`` labelled documents are used, chosen by a hash
    of doc_id: two thirds for the weights, one third for the probability.  Null
    ids, other label values and labels without a document are ignored.  Without
    documents of both classes every text gets the share of good ones, or 1/2.
    """
    known = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
             .where("doc_id is not null and quality in (0, 1)").orderBy(F.xxhash64("doc_id", F.lit(29)), "doc_id").limit(sample_documents))
    sample = stored(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                    .join(F.broadcast(known), "doc_id")
                    .select("text", "quality", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("calibrates")), "rules-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, quality in zip(batch["text"], batch["quality"]):
                found = [np.unique(buckets, return_counts=True) for buckets, _ in _ngrams([text.encode()])]
                shares = np.concatenate([counts / max(counts.sum(), 1) for _, counts in found])
                yield pd.DataFrame({"quality": [quality], "shares": [shares.astype(np.float32).tobytes()],
                                    "buckets": [np.concatenate([buckets for buckets, _ in found]).astype(np.uint16).tobytes()]})

    rows = (sample.where("not calibrates").mapInPandas(count, "quality int, shares binary, buckets binary")
            .orderBy("quality", F.xxhash64("buckets")).collect())
    y = np.array([row.quality for row in rows], dtype=float)
    prior = float(y.mean()) if len(y) else 0.5
    if prior in (0.0, 1.0) or not len(y):
        return RulesModel(np.zeros(3 * BUCKETS), 0.0, float(np.log(max(prior, 1e-9)) - np.log(max(1 - prior, 1e-9))))
    buckets = [np.frombuffer(row.buckets, dtype=np.uint16) for row in rows]
    weights = _fit_weights(np.repeat(np.arange(len(rows)), list(map(len, buckets))), np.concatenate(buckets).astype(np.int64),
                           np.concatenate([np.frombuffer(row.shares, dtype=np.float32) for row in rows]).astype(float), y)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"margin": [_margins([text.encode()], weights)[0] for text in batch["text"]], "quality": batch["quality"]})

    unseen = (sample.where("calibrates").select("text", "quality").mapInPandas(weigh, "margin double, quality int")
              .orderBy("margin", "quality").collect())
    if not unseen:
        return RulesModel(weights, 1.0, float(np.log(prior) - np.log(1 - prior)))
    return RulesModel(weights, *_fit_curve(np.array([r.margin for r in unseen]), np.array([r.quality for r in unseen], dtype=float)))


def _repeated_words(hashes: np.ndarray, words: int) -> int:
    """Words inside windows that occur at least twice, given the windows' hashes."""
    if words < REPEAT_WINDOW:
        return 0
    _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    often = np.flatnonzero(counts[place] > 1)
    edges = np.zeros(words + 1, dtype=np.int64)
    np.add.at(edges, often, 1)
    np.add.at(edges, often + REPEAT_WINDOW, -1)
    return int((edges.cumsum() > 0).sum())


def _ruled(texts: list[str], model: RulesModel) -> Iterator[dict]:
    raw = [text.encode() for text in texts]
    hashes, bounds = shingle_hashes([text.translate(TO_SPACES) for text in raw], REPEAT_WINDOW)
    probability = _logistic(model.slope * _margins(raw, model.weights) + model.height)
    for i, (text, data) in enumerate(zip(texts, raw)):
        words = len(data.split())
        lines = [line for line in data.split(b"\n") if line.strip()]
        repeated = _repeated_words(hashes[bounds[i]:bounds[i + 1]], words)
        failed = words < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * words
        yield {"n_words": words, "word_chars": len(text) - (len(data) - len(data.translate(None, SPACE))),
               "n_symbols": len(data) - len(data.translate(None, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
               "n_repeat_words": repeated, "base_failed": failed, "probability": float(probability[i]),
               "kept": not failed and bool(probability[i] >= LEAST_PROBABILITY)}


def with_rules(documents: DataFrame, model: RulesModel, keep_text: bool = False) -> DataFrame:
    """``documents`` with rules, the counts and verdict of their text.

    A struct of n_words (runs of characters between ASCII white space),
    word_chars (their characters), n_symbols, n_dup_lines (lines with a word
    that equal an earlier one), n_repeat_words (words in windows of eight that
    occur at least twice), base_failed (too few words, or too many repeated),
    probability of good quality, and kept.  Null and empty texts have no words
    and fail.  The text itself goes unless ``keep_text`` is set.
    """

    def prepare():
        def apply(texts: list[str]) -> pa.Array:
            found, start, size = [], 0, 0
            for i, text in enumerate(texts):
                if i > start and size + len(text) > GROUP_BYTES:
                    found += _ruled(texts[start:i], model)
                    start, size = i, 0
                size += len(text)
            return pa.array(found + list(_ruled(texts[start:], model)) if texts else [], RULES_ARROW)

        return apply

    return with_computed(documents, "text", "rules", RULES, prepare, keep_text)
