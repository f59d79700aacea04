"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random directions and the projections cut
into steps of fixed width; vectors that agree in all steps of a table share a
bucket.  Several tables find nearly every close pair.

A vector has one entry per table, so the entries carry only a sketch: on which
sides of some random planes the vector lies.  Entries whose sketch is like no
other in the bucket end there.  The rest meet again with their vectors, and
the cosine of each pair is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.pairs import LINKED, block_pairs, brought_together, pairs_in_groups, row_results, whole_groups
from kilowatch.llm.storage import stored
from kilowatch.operators.linking import components

WIDTH = 2.0
STRANGERS = 10
COMPARED = 1 << 16
#: Planes of a sketch, in words of 64 bits.
WORDS = 4
#: Rows hashed at a time.
HASHED = 1_024

BUCKET = ["table", "bucket"]


def agreement(distance: float, width: float = WIDTH) -> float:
    """Probability that two points at ``distance`` fall into the same step of a random projection."""
    r = width / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def table_sizes(vectors: int, threshold: float, missed: float) -> tuple[int, int]:
    """Projections per table and number of tables.

    A bucket meets about ten unrelated vectors whatever the input, and a pair
    just at ``threshold`` is missed with probability ``missed``.
    """
    projections = max(1, ceil(log(max(vectors / STRANGERS, 2)) / -log(agreement(sqrt(2)))))
    found = agreement(sqrt(2 - 2 * threshold)) ** projections
    return projections, max(1, ceil(log(missed) / log(1 - found)))


class Hashes:
    """Bucket keys and sketches of vectors of length 1."""

    def __init__(self, projections: int, tables: int, seed: int):
        self.projections, self.tables, self.seed = projections, tables, seed
        self.mixer = np.random.default_rng(seed).integers(1, 1 << 62, projections, dtype=np.int64) | 1
        self.drawn: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _draw(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if size not in self.drawn:
            draw = np.random.default_rng([self.seed, size])
            self.drawn[size] = (draw.standard_normal((size, self.projections * self.tables)),
                                draw.uniform(0, WIDTH, self.projections * self.tables),
                                draw.standard_normal((size, 64 * WORDS)))
        return self.drawn[size]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in every table."""
        directions, shifts, _ = self._draw(vectors.shape[1])
        found = np.empty((len(vectors), self.tables), dtype=np.int64)
        for low in range(0, len(vectors), HASHED):
            steps = np.floor((vectors[low:low + HASHED] @ directions + shifts) / WIDTH).astype(np.int64)
            found[low:low + HASHED] = (steps.reshape(-1, self.tables, self.projections) * self.mixer).sum(axis=2)
        return found + vectors.shape[1]

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """One row of ``WORDS`` numbers per vector, whose bits are sides of planes."""
        return np.packbits(vectors @ self._draw(vectors.shape[1])[2] >= 0, axis=1).view(np.int64)


def most_apart(threshold: float) -> int:
    """Bits in which the sketches of a pair at ``threshold`` differ at most, but for one pair in many millions."""
    share = acos(threshold) / pi
    return ceil(64 * WORDS * share + 7 * sqrt(64 * WORDS * share * (1 - share)))


def with_like_sketches(entries: DataFrame, apart: int) -> DataFrame:
    """Entries (table, bucket, id, sketch) that share a bucket with a sketch at most ``apart`` bits away.

    They are dealt out to pairs of blocks (see ``block_pairs``) and lose their sketch.
    """
    kept = ["id", *BUCKET, "low", "high", "own"]

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, [*BUCKET, "low", "high"]):
            sketch = pc.list_flatten(table["sketch"]).to_numpy().view(np.uint64).reshape(-1, WORDS)
            like = np.zeros(len(group), dtype=bool)
            for left, right in pairs_in_groups(group, *(table[name].to_numpy() for name in ("low", "high", "own"))):
                near = np.bitwise_count(sketch[left] ^ sketch[right]).sum(axis=1) <= apart
                like[left[near]] = like[right[near]] = True
            yield from table.select(kept).filter(pa.array(like)).to_batches()

    return brought_together(block_pairs(entries, BUCKET), BUCKET).mapInArrow(
        screen, "id long, table int, bucket long, low int, high int, own int")


def near_vectors(embeddings: DataFrame, threshold: float = 0.9, missed: float = 0.001,
                 seed: int = 42) -> DataFrame:
    """Links between vectors with a cosine of at least ``threshold``.

    Takes vec_id and embedding and returns one row per input row: vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id
    reachable by links, itself included) and kept (vec_id = component_id).
    Vectors that are null, empty or zero or hold null or non-finite components
    link with nothing, nor do vectors of different lengths or with a null
    vec_id (whose component_id and kept are null).  Rows that repeat a vec_id
    count as one vector, the one that sorts first, and share its result.

    One of equal vectors is compared with others and stands for all of them.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("id"),
                             F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = stored(rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
                    .groupBy("id").agg(F.min("vector").alias("vector"))
                    .withColumn("copy", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))), "vectors")
    copies = stored(usable.groupBy("copy").agg(F.min("id").alias("first"), F.count("*").alias("weight")), "vector-copies")
    member = stored(usable.select("id", "copy").join(copies, "copy").select("id", "first"), "vector-members")
    chosen = copies.select(F.col("first").alias("id"), "weight")
    single = usable.join(chosen, "id").select("id", "vector", "weight")
    projections, tables = table_sizes(copies.count(), threshold, missed)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(projections, tables, seed)
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                every = _unit(part["vector"].flatten().to_numpy().reshape(-1, size))
                for low in range(0, len(every), HASHED):
                    vectors = every[low:low + HASHED]
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].slice(low, HASHED), pa.array(list(hashes.keys(vectors)), pa.list_(pa.int64())),
                         pa.array(list(hashes.sketches(vectors)), pa.list_(pa.int64()))], names=["id", "keys", "sketch"])

    keys = stored(single.mapInArrow(hashed, "id long, keys array<long>, sketch array<long>"), "vector-keys")
    entries = keys.select("id", "sketch", F.posexplode("keys").alias(*BUCKET))
    alike = stored(with_like_sketches(entries, most_apart(threshold)), "vector-entries")
    compared = brought_together(alike.join(single, "id"), BUCKET)

    hashes = Hashes(projections, tables, seed)

    def close(table: pa.Table, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = pc.list_value_length(table["vector"]).to_numpy()
        vectors = np.zeros((len(sizes), int(sizes.max())))
        vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = pc.list_flatten(table["vector"]).to_numpy()
        vectors = _unit(vectors)
        every = np.empty((len(sizes), tables), dtype=np.int64)
        for size in np.unique(sizes):
            every[sizes == size] = hashes.keys(vectors[sizes == size, :size])
        number, low, high, own = (table[name].to_numpy() for name in ("table", "low", "high", "own"))
        lefts, rights = [], []
        for left, right in pairs_in_groups(group, low, high, own):
            for at in range(0, len(left), COMPARED):
                a, b = left[at:at + COMPARED], right[at:at + COMPARED]
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
                a, b = a[near & (sizes[a] == sizes[b])], b[near & (sizes[a] == sizes[b])]
                # a pair counts in the first table that brings it together
                first = np.argmax(every[a] == every[b], axis=1) == number[a]
                lefts.append(a[first])
                rights.append(b[first])
        return (np.concatenate(lefts), np.concatenate(rights)) if lefts else (group[:0], group[:0])

    links = stored(compared.mapInArrow(row_results(close, [*BUCKET, "low", "high"]), LINKED), "vector-links")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("others"))
    groups = components(links.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    of_class = stored(chosen.join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("id").alias("first"), (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector-classes")
    result = stored(member.join(of_class, "first").select("id", "n_links", "component_id"), "vector-results")
    return (rows.select("id").join(result, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; scaling by the largest component first avoids overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
