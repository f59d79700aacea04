"""Pairs within buckets, and groups of linked ids.

Similarity searches put rows that may be alike into buckets.  A bucket can hold
thousands of rows, so it is split into blocks and every pair of blocks is
dealt out by itself; only counts and spanning links leave it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def block_pairs(members: DataFrame, bucket: list[str], block: int = BLOCK) -> DataFrame:
    """Deal ``members`` (bucket columns, id, more) out to pairs of blocks.

    Buckets of one row disappear.  A bucket of n rows has n / ``block`` blocks
    by a hash of id, and each of its rows goes to as many block pairs.  Adds
    low and high, the pair, and own, this row's block.
    """
    sizes = members.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    return (members.join(sizes, bucket)
            .withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .drop("n", "blocks", "other"))


def brought_together(rows: DataFrame, bucket: list[str]) -> DataFrame:
    """Every pair of blocks in one partition, in one run of rows."""
    keys = [*bucket, "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, "id")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 rows: int = 4_096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups of equal ``keys`` from sorted batches, with the group number of each row."""
    held: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows, dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return np.cumsum(change)

    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        group = numbered(table)
        end = int(np.searchsorted(group, group[-1]))
        if end:
            yield table.slice(0, end), group[:end]
        held = table.slice(end).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        if table.num_rows:
            yield table, numbered(table)


def pairs_in_groups(group: np.ndarray, low: np.ndarray, high: np.ndarray,
                    own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs that each block pair is to compare, a few at a time.

    Within one block these are all pairs, and between two blocks those across.
    """
    first, distance = np.arange(len(group)), 0
    while len(first):
        distance += 1
        first = first[first + distance < len(group)]
        first = first[group[first] == group[first + distance]]
        wanted = (low[first] == high[first]) | (own[first] != own[first + distance])
        if wanted.any():
            yield first[wanted], first[wanted] + distance


def spanning_labels(rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row, the smallest row that it reaches through the links left-right."""
    label = np.arange(rows)
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if (label == before).all():
            return label


def row_results(links: Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]], keys: list[str],
                ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function that gives, per row with links, its id, their number and a spanning link.

    ``links`` finds the linked row numbers of a table of whole groups.  The
    output has id, reach (an id of the same connected group) and n_links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, keys):
            left, right = links(table, group)
            if not len(left):
                continue
            weight = table["weight"].to_numpy() if "weight" in table.column_names else np.ones(table.num_rows)
            count = (np.bincount(left, weight[right], table.num_rows)
                     + np.bincount(right, weight[left], table.num_rows)).astype(np.int64)
            label = spanning_labels(table.num_rows, left, right)
            linked = np.flatnonzero(count)
            ids = table["id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]]),
                                              pa.array(count[linked])], names=["id", "reach", "n_links"])

    return run


LINKED = "id long, reach long, n_links long"
