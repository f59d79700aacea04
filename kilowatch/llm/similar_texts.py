"""Similarity join of documents on word n-grams with Bayesian pruning.

Documents that share a band of MinHash values are candidates.  Their values
are compared a few at a time, and a pair is dropped as soon as the posterior
probability that its Jaccard similarity reaches the threshold falls below a
tolerance.  What survives forms small groups, within which the similarity of
every pair is computed exactly from the n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.pairs import LINKED, block_pairs, brought_together, pairs_in_groups, row_results
from kilowatch.llm.storage import stored
from kilowatch.llm.words import shingle_hashes, word_bytes
from kilowatch.operators.linking import components

WORDS = 5
BANDS, ROWS = 16, 4
HASHES = BANDS * ROWS
STEP = 8
TOLERANCE = 1e-5
PIECE = 1 << 18
COLUMNS = 1 << 12

_draw = np.random.default_rng(20_240_229)
_FACTORS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_MASKS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def signatures(texts: list[bytes]) -> np.ndarray:
    """MinHash values of each text (as ``word_bytes``) that has a word; the others hold the largest value."""
    hashes, bounds = shingle_hashes(texts, WORDS)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    least = np.full((len(texts), HASHES), np.uint32(0xFFFFFFFF))
    if len(filled):
        for k in range(HASHES):
            least[filled, k] = np.minimum.reduceat((short ^ _MASKS[k]) * _FACTORS[k], bounds[filled])
    return least


@cache
def least_matches(threshold: float) -> tuple[int, ...]:
    """For 8, 16, ... compared values, the fewest matches that keep a pair.

    With a uniform prior and m matches among n values the similarity has the
    posterior Beta(m + 1, n - m + 1); the pair stays if it exceeds
    ``threshold`` with a probability of at least the tolerance.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= threshold].sum() >= TOLERANCE * density.sum():
                needed.append(m)
                break
    return tuple(needed)


def _split(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of texts of about 256 KB, so that intermediate arrays stay small."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= PIECE:
            yield part
            part, size = [], 0
    if part:
        yield part


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, done = batch["id"], 0
        texts = [word_bytes(text or "") for text in batch["text"].to_pylist()]
        for part in _split(texts):
            values = signatures(part)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(done, len(part)),
                 pa.array([xxhash.xxh3_128_digest(text) if text.strip() else None for text in part], pa.binary()),
                 pa.array([row.tobytes() for row in values], pa.binary()),
                 pa.array(list(_bands(values)), pa.list_(pa.int64()))],
                names=["id", "copy", "signature", "bands"])
            done += len(part)


def _bands(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of values."""
    parts = values.reshape(len(values), BANDS, ROWS).astype(np.uint64)
    key = np.zeros(parts.shape[:2], dtype=np.uint64)
    for k in range(ROWS):
        key = (key ^ parts[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def similar_texts(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of at least ``threshold``.

    Takes doc_id and text and returns one row per input row: doc_id, class_id
    (smallest doc_id reachable through links, itself included), n_links (other
    documents linked directly, copies included) and kept (doc_id = class_id).
    A text of one to four words is one shingle; null texts and texts without
    words link with nothing.  Rows that repeat a doc_id share one result, for
    which their texts should agree.  Rows with a null doc_id link with nothing,
    and their class_id and kept are null.

    Texts with the same words are copies: one of them stands for all.  A pair
    just at the threshold is overlooked with a probability of about 0.0002.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    known = stored(rows.where("id is not null and text is not null").mapInArrow(
        _digests, "id long, copy binary, signature binary, bands array<long>").where("copy is not null"), "minhashes")
    ids = known.select("id", "copy").distinct()
    # stored, so that the join reads both sides as they are and Spark can split a text with very many copies
    copies = stored(ids.groupBy("copy").agg(F.min("id").alias("first"), F.count("*").alias("weight")), "copy-groups")
    member = stored(ids.join(copies, "copy").drop("copy"), "copies")
    chosen = member.where("id = first").select("id", "weight").groupBy("id").agg(F.max("weight").alias("weight"))
    single = known.join(chosen, "id", "left_semi").dropDuplicates(["id"])

    needed = least_matches(threshold)

    def alike(table: pa.Table, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
        low, high, own = (table[name].to_numpy() for name in ("low", "high", "own"))
        lefts, rights = [group[:0]], [group[:0]]
        for left, right in pairs_in_groups(group, low, high, own):
            matches = np.zeros(len(left), dtype=np.int64)
            for step, least in enumerate(needed):
                part = slice(step * STEP, step * STEP + STEP)
                matches += (values[left, part] == values[right, part]).sum(axis=1)
                stays = matches >= least
                left, right, matches = left[stays], right[stays], matches[stays]
            lefts.append(left)
            rights.append(right)
        return np.concatenate(lefts), np.concatenate(rights)

    entries = single.select("id", F.posexplode("bands").alias("band", "bucket"))
    candidates = brought_together(
        block_pairs(entries, ["band", "bucket"]).join(single.select("id", "signature"), "id"), ["band", "bucket"])
    likely = candidates.mapInArrow(row_results(alike, ["band", "bucket", "low", "high"]), LINKED)
    groups = stored(components(likely.select(F.col("id").alias("a"), F.col("reach").alias("b"))), "likely-groups")

    def exact(table: pa.Table, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high, own = (table[name].to_numpy() for name in ("low", "high", "own"))
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=group[-1] + 1))
        lefts, rights = [group[:0]], [group[:0]]
        for start, end in zip(edges[:-1], edges[1:]):
            texts = [word_bytes(text) for text in table["text"].slice(start, end - start).to_pylist()]
            near = np.triu(jaccard(texts) >= threshold, 1)
            if low[start] != high[start]:
                near &= own[start:end, None] != own[None, start:end]
            left, right = np.nonzero(near)
            lefts.append(left + start)
            rights.append(right + start)
        return np.concatenate(lefts), np.concatenate(rights)

    texts = (rows.where("text is not null").join(groups.select("id").join(chosen, "id"), "id")
             .dropDuplicates(["id"]))
    compared = brought_together(
        block_pairs(groups.withColumnRenamed("component", "bucket"), ["bucket"]).join(texts, "id"), ["bucket"])
    links = stored(compared.mapInArrow(row_results(exact, ["bucket", "low", "high"]), LINKED), "text-links")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("others"))
    final = components(links.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    of_class = stored(chosen.join(counts, "id", "left").join(final, "id", "left")
                      .select(F.col("id").alias("first"), F.coalesce("others", F.lit(0)).alias("others"),
                              F.coalesce("component", "id").alias("class_id")), "classes")
    result = (member.join(of_class, "first").groupBy("id")
              .agg(F.min("class_id").alias("class_id"), F.max(F.col("others") + F.col("weight") - 1).alias("n_links")))
    return (rows.select("id").join(result, "id", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def jaccard(texts: list[bytes]) -> np.ndarray:
    """Jaccard similarity of the shingle sets of every pair of ``texts``, exactly."""
    hashes, bounds = shingle_hashes(texts, WORDS)
    _, column = np.unique(hashes, return_inverse=True)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(texts), len(texts)), dtype=np.float64)
    for low in range(0, int(column[-1]) + 1, COLUMNS):  # a slice of the distinct shingles at a time
        at = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        held = np.zeros((len(texts), COLUMNS), dtype=np.float32)
        held[row[at], column[at] - low] = 1
        common += held @ held.T
    size = np.diagonal(common)
    return common / np.maximum(size[:, None] + size[None, :] - common, 1)
