"""Exact percentiles of columns of any size.

Spark's ``percentile`` keeps every distinct value of a group in one buffer,
and ``percentile_approx`` returns a value near the requested rank.  Here the
values are counted first, which spreads them over all tasks by group and
value.  A wanted rank is then narrowed down through sums of those counts: to a
log-scaled bucket of values, to one of many equal-width slices of the bucket,
and to a value of the slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.operators.ranks import cumulative, value_bucket

# Equal-width slices of a bucket; only the values of one slice are sorted together.
SLICES = 1 << 16


def _holding(parts: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Per group of ``parts``, the part with the ``_at``-th of all ``_n`` values; ``_at`` then counts from its start."""
    before = F.sum("_n").over(cumulative(keys, order)) - F.col("_n")
    return parts.withColumn("_at", F.col("_at") - before).where("_at >= 0 and _at < _n")


def exact_percentiles(long_df: DataFrame, keys: Sequence[str], value: str,
                      probs: Sequence[float], slices: int = SLICES,
                      extra_aggs: Sequence = ()) -> DataFrame:
    """Percentiles of ``value`` per ``keys`` group, interpolated linearly at position p(n-1) from 0.

    Returns one row per group with ``count`` (non-null values), the columns of
    ``extra_aggs`` (aggregate expressions) and one column ``p<i>`` per entry of
    ``probs`` (NULL for an empty group).
    """
    keys = list(keys)
    if not keys:
        # A constant group key keeps every join an equi-join.
        whole = exact_percentiles(long_df.withColumn("_all", F.lit(0)), ["_all"],
                                  value, probs, slices, extra_aggs)
        return whole.drop("_all")
    x = F.col(value).cast("double")
    groups = long_df.groupBy(*keys).agg(F.count(x).alias("count"), *extra_aggs)
    positions = [F.lit(float(p)) * (F.col("count") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[end(p) for p in positions for end in (F.floor, F.ceil)]))
    wanted = groups.where("count > 0").select(*keys, F.explode(ranks).alias("_rank")).withColumn("_at", F.col("_rank"))

    by_rank = [*keys, "_rank"]
    largest = F.lit(2**63 - 1)  # the bucket of infinity, which NaN follows
    counts = (long_df.select(*keys, x.alias("_x")).where("_x is not null")
              .groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bucket", F.when(F.isnan("_x"), largest).otherwise(value_bucket(F.col("_x")))))
    buckets = counts.groupBy(*keys, "_bucket").agg(
        F.sum("_n").alias("_n"), F.min("_x").alias("_low"), F.max("_x").alias("_high"))
    bucket = _holding(buckets.join(wanted, keys), by_rank, "_bucket").drop("_n")

    share = (F.col("_x") - F.col("_low")) / (F.col("_high") - F.col("_low"))
    inside = (counts.join(bucket, [*keys, "_bucket"])
              .withColumn("_slice", F.when(F.col("_high") > F.col("_low"), F.floor(share * slices)).otherwise(0)))
    sliced = inside.groupBy(*by_rank, "_slice").agg(F.sum("_n").alias("_n"), F.first("_at").alias("_at"))
    piece = _holding(sliced, by_rank, "_slice").drop("_n")
    found = _holding(inside.drop("_at").join(piece, [*by_rank, "_slice"]), by_rank, "_x")

    values = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_x"))).alias("_values"))
    low, high = (lambda p: F.col("_values")[F.floor(p)]), (lambda p: F.col("_values")[F.ceil(p)])
    return (groups.join(values, keys, "left")
            .withColumns({f"p{i}": low(p) + (p - F.floor(p)) * (high(p) - low(p)) for i, p in enumerate(positions)})
            .drop("_values"))
