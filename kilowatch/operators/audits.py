"""Random audits: a weighted draw without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.operators.ranks import cumulative

BUCKETS = 4096


def weighted_draw(pool: DataFrame, weight: str, key: str, most_weight: float, one_in: int = 10,
                  seed: int = 42) -> DataFrame:
    """One in ``one_in`` rows of ``pool``, rounded up, with draw, their place in the order of drawing.

    Every row waits for a random time, exponentially distributed with its
    weight as rate; the rows whose time comes first are drawn.  That equals
    drawing row after row with probabilities in proportion to the weights of
    those left.  The time depends on ``seed`` and ``key`` only, not on the
    order of rows.  Weights must lie above 0 and at most at ``most_weight``.

    The order is found through buckets of times, so no task sorts the pool.
    """
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
    timed = (pool.withColumn("_time", -F.ln(unit) / F.col(weight))
             .withColumn("_bucket", F.floor((1 - F.exp(-F.col("_time") * most_weight)) * BUCKETS)))
    wanted = F.ceil(pool.select(F.count(F.lit(1))).scalar() / one_in)
    buckets = (timed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n"))
               .where(F.col("_before") < wanted))
    place = F.col("_before") + F.row_number().over(cumulative(["_bucket"], "_time").orderBy("_time", key))
    return (timed.join(buckets, "_bucket").withColumn("draw", place.cast("int")).where(F.col("draw") <= wanted)
            .select(*pool.columns, "draw"))
