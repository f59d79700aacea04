"""Synthetic rows of a rare class, interpolated between similar real ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.operators.ranks import random_places
from kilowatch.session import stored

NEIGHBOURS = 5
#: Rows of one leaf, which are compared with each other.
LEAF_ROWS = 2_000
TREES = 8
#: Rows on which the trees are fitted, chosen by a hash of the key.
SAMPLE = 50_000


def _projection_trees(sample: np.ndarray, depth: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per tree, a random direction for each level and the median along it for each node."""
    draw = np.random.default_rng(seed)
    trees = []
    for _ in range(TREES if depth else 1):
        directions = draw.normal(size=(depth, sample.shape[1]))
        cuts, node = np.zeros(2 ** depth), np.ones(len(sample), dtype=np.int64)
        for along in (sample @ direction for direction in directions):
            medians = pd.Series(along).groupby(node).median()
            cuts[medians.index] = medians
            node = 2 * node + (along > cuts[node])
        trees.append((directions, cuts))
    return trees


def _leaves(x: np.ndarray, directions: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    node = np.ones(len(x), dtype=np.int64)
    for direction in directions:
        node = 2 * node + (x @ direction > cuts[node])
    return node


def nearest(rows: DataFrame, key: str, features: Sequence[str], k: int = NEIGHBOURS, leaf_rows: int = LEAF_ROWS,
            seed: int = 42) -> DataFrame:
    """The ``k`` nearest other rows by Euclidean distance, as (key, neighbours), an array of keys.

    Trees of random projections deal the rows into leaves of about
    ``leaf_rows``; only rows that share a leaf in one of the trees are
    compared, so the work grows with the rows, not with their square.  Few rows
    fit one leaf and the result is exact; many may miss a neighbour that a cut
    parts from them in every tree.  Larger leaves, as rows with equal features
    make, are split at random.
    """
    points = rows.select(F.col(key).alias("id"), F.array(*[F.col(f).cast("double") for f in features]).alias("x"))
    count = points.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / leaf_rows))))
    sample = [r.x for r in points.orderBy(F.xxhash64(F.lit("trees"), "id"), "id").limit(SAMPLE).collect()] if depth else []
    trees = _projection_trees(np.array(sample).reshape(len(sample), len(features)), depth, seed)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["x"].tolist()).reshape(len(batch), len(features))
            for number, tree in enumerate(trees):
                yield batch.assign(tree=number, leaf=_leaves(x, *tree))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, x = group["id"].to_numpy(), np.array(group["x"].tolist())
        if len(ids) < 2:
            return group.assign(other=group["id"], distance=0.0).loc[[], ["id", "other", "distance"]]
        norms = (x ** 2).sum(axis=1)
        rough = norms[:, None] + norms - 2 * x @ x.T
        np.fill_diagonal(rough, np.inf)
        wanted = min(k, len(ids) - 1)
        close = np.argpartition(rough, min(2 * k, len(ids)) - 1, axis=1)[:, :2 * k]  # exact distances decide among these
        exact = ((x[:, None] - x[close]) ** 2).sum(axis=2)
        exact[close == np.arange(len(ids))[:, None]] = np.inf
        best = np.argsort(exact, axis=1, kind="stable")[:, :wanted]
        at = np.arange(len(ids))[:, None]
        return pd.DataFrame({"id": np.repeat(ids, wanted), "other": ids[close[at, best]].ravel(),
                             "distance": exact[at, best].ravel()})

    dealt = stored(points.mapInPandas(deal, "id string, x array<double>, tree int, leaf bigint"), "projected")
    sizes = dealt.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / (2 * leaf_rows)).alias("parts"))
    pairs = (dealt.join(sizes, ["tree", "leaf"])
             .groupBy("tree", "leaf", F.pmod(F.xxhash64(F.lit("part"), "id"), "parts").alias("part"))
             .applyInPandas(compare, "id string, other string, distance double"))
    closest = F.slice(F.array_sort(F.collect_set(F.struct("distance", "other"))), 1, k)
    return pairs.groupBy("id").agg(closest.alias("near")).select(F.col("id").alias(key), F.col("near.other").alias("neighbours"))


def balanced(rows: DataFrame, features: Sequence[str], label: str = "target", key: str = "client_id",
             seed: int = 42, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``rows`` with synthetic rows of label 1 added until both labels have equally many.

    Returns key, copy, neighbour_id, share, label and ``features``.  Real rows
    are copy 0.  Copy 1, 2, ... of a row lie the random ``share`` of the way to
    a random one of its five nearest rows of label 1.  With fewer than two rows of
    label 1, or no fewer than others, nothing is added.  Every choice is a hash
    of ``seed``, key and copy, so the order of rows has no effect.
    """
    real = rows.select(key, F.lit(0).alias("copy"), F.lit(None).cast("string").alias("neighbour_id"),
                       F.lit(None).cast("double").alias("share"), F.col(label).cast("double").alias(label),
                       *[F.col(f).cast("double").alias(f) for f in features])
    positives, others = rows.select(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    if positives < 2 or positives >= others:
        return real
    each, extra = divmod(others - positives, positives)
    source = stored(real.where(F.col(label) == 1), "rare-rows")
    near = nearest(source, key, features, leaf_rows=leaf_rows, seed=seed)
    number = lambda what: F.xxhash64(F.lit(f"{what} {seed}"), key, "copy")
    copies = (random_places(source.select(key), [], key, seed, "place").join(near, key)
              .select(key, "neighbours", F.explode(F.sequence(F.lit(0), each + (F.col("place") < extra).cast("int"))).alias("copy"))
              .where("copy > 0")
              .select(key, "copy", F.get("neighbours", F.pmod(number("neighbour"), F.size("neighbours")).cast("int"))
                      .alias("neighbour_id"), (F.shiftrightunsigned(number("share"), 11) / F.lit(2.0**53)).alias("share")))
    other = source.select(F.col(key).alias("neighbour_id"), *[F.col(f).alias(f"_{f}") for f in features])
    synthetic = (copies.join(source.drop("copy", "neighbour_id", "share"), key).join(other, "neighbour_id")
                 .select(key, "copy", "neighbour_id", "share", label,
                         *[(F.col(f) + F.col("share") * (F.col(f"_{f}") - F.col(f))).alias(f) for f in features]))
    return real.unionByName(synthetic)
