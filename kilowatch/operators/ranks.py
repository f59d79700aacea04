"""Rank-based group operators that stay distributed for very large groups.

A per-group window over raw rows sends every row of a group to one task, so a
single bulk account holding a large share of the rows would be sorted by one
executor.  The operators here first count rows per (group, value), which map-side
aggregation shrinks, then locate ranks through a coarse order-preserving bucket
of the value.  Every window therefore spans either the buckets of one group
(a few thousand at most) or the distinct values of one bucket of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of |value|; more buckets mean smaller windows.
BUCKETS_PER_OCTAVE = 16


def value_bucket(value: Column) -> Column:
    """An integer that never decreases as ``value`` grows (log-scaled)."""
    v = value.cast("double")
    return F.when(v >= 0, F.floor(F.log2(v + F.lit(1.0)) * BUCKETS_PER_OCTAVE)) \
        .otherwise(F.lit(-1) - F.floor(F.log2(F.lit(1.0) - v) * BUCKETS_PER_OCTAVE))


def cumulative(keys: Sequence[str], order: str) -> Window:
    return (Window.partitionBy(*keys).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def count_below_quantile(df: DataFrame, keys: Sequence[str], value: str,
                         q: float) -> DataFrame:
    """Per group: non-null values strictly below the group's q-quantile.

    The quantile interpolates linearly between neighbouring ordered values at
    position q(n-1) (0-based) of the group's n non-null values.  A value x lies
    strictly below it exactly when fewer than K+1 values are <= x, where
    K = ceil(q(n-1)) computed in double precision; equivalently x is smaller
    than the (K+1)-th smallest value.  Returns ``keys``, ``n_values`` and
    ``below`` for groups with at least one non-null value.
    """
    keys = list(keys)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, F.col(value).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_cnt")))
    return count_below_quantile_from_counts(counts, keys, "_v", "_cnt", q)


def count_below_quantile_from_counts(counts: DataFrame, keys: Sequence[str], value: str,
                                     count: str, q: float) -> DataFrame:
    """``count_below_quantile`` over (keys, value, count) rows, one per distinct value.

    Rows whose ``value`` is NULL are ignored, so ``value`` may be a
    conditional expression that selects the relevant rows of a wider table.
    """
    keys = list(keys)
    v = F.col(value)
    counts = counts.select(*keys, v.alias("_v"), F.col(count).alias("_cnt"),
                           value_bucket(v).alias("_b"))
    per_bucket = counts.groupBy(*keys, "_b").agg(
        F.sum(F.when(F.col("_v").isNotNull(), F.col("_cnt"))).alias("_bcnt"))
    n_values = F.sum("_bcnt").over(Window.partitionBy(*keys))
    target = (per_bucket.where(F.col("_bcnt").isNotNull())
              .select(*keys, "_b", "_bcnt", n_values.alias("n_values"),
                      F.sum("_bcnt").over(cumulative(keys, "_b")).alias("_cum"),
                      F.ceil((n_values - 1) * F.lit(float(q))).alias("_k"))
              .where((F.col("_cum") - F.col("_bcnt") <= F.col("_k"))
                     & (F.col("_k") < F.col("_cum"))))
    located = (counts.join(target.select(*keys, "_b", "n_values", "_k",
                                         (F.col("_cum") - F.col("_bcnt")).alias("_before")),
                           keys + ["_b"])
               .select(*keys, "n_values", "_k", "_cnt",
                       (F.col("_before") + F.sum("_cnt").over(cumulative(keys, "_v")))
                       .alias("_incl"))
               .where((F.col("_incl") - F.col("_cnt") <= F.col("_k"))
                      & (F.col("_k") < F.col("_incl"))))
    return located.select(*keys, "n_values",
                          (F.col("_incl") - F.col("_cnt")).alias("below"))


def take_smallest_per_group(df: DataFrame, group: str, order: str, tie: str,
                            quotas: DataFrame, flag: str = "selected",
                            bucket_bits: int = 10) -> DataFrame:
    """Flag, per ``group``, the ``quota`` rows smallest by (``order``, ``tie``).

    ``order`` is a long (typically a seeded hash) and ``quotas`` has columns
    ``group`` and ``quota``.  Rows are counted per (group, top bits of order),
    whole buckets below the boundary are taken, and only the boundary bucket
    is ranked row by row, so no task sorts a whole group.
    """
    shift = 64 - bucket_bits
    rows = df.withColumn("_b", F.shiftright(F.col(order), shift))
    per_bucket = rows.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_bcnt"))
    bounds = (per_bucket
              .withColumn("_cum", F.sum("_bcnt").over(cumulative([group], "_b")))
              .join(quotas, group)
              .select(group, "_b", "quota",
                      (F.col("_cum") - F.col("_bcnt")).alias("_before"), "_cum"))
    ranked = rows.join(bounds, [group, "_b"])
    inside = Window.partitionBy(group, "_b").orderBy(order, tie)
    chosen = (F.when(F.col("_cum") <= F.col("quota"), F.lit(True))
              .when(F.col("_before") >= F.col("quota"), F.lit(False))
              .otherwise(F.col("_before") + F.row_number().over(inside)
                         <= F.col("quota")))
    return ranked.withColumn(flag, chosen).drop("_b", "quota", "_before", "_cum")


def random_places(df: DataFrame, group: Sequence[str], key: str, seed: int, name: str,
                  bucket_bits: int = 10) -> DataFrame:
    """``df`` with ``name``, each row's place from 0 in a random order of its ``group``.

    The order follows a seeded hash of ``key`` and is found through its top
    bits, so no task sorts a whole group.
    """
    group = list(group)
    rows = (df.withColumn("_order", F.xxhash64(F.lit(str(seed)), key))
            .withColumn("_bucket", F.shiftright("_order", 64 - bucket_bits)))
    before = (rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select(*group, "_bucket", (F.sum("_n").over(cumulative(group, "_bucket")) - F.col("_n")).alias("_before")))
    inside = Window.partitionBy(*group, "_bucket").orderBy("_order", key)
    return (rows.join(before, [*group, "_bucket"])
            .withColumn(name, F.col("_before") + F.row_number().over(inside) - 1).select(*df.columns, name))
