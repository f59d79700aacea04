"""Scores turned into probabilities by isotonic regression on known outcomes."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.operators.evaluation import labelled

POOLS = "low double, high double, n double, total double"
BUCKETS = 4096


def _pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbours whose mean does not rise, over rows in the order of ``low``."""
    pools: list[list[float]] = []
    for batch in batches:
        for pool in batch.to_numpy().tolist():
            while pools and pools[-1][3] * pool[2] >= pool[3] * pools[-1][2]:
                low, _, n, total = pools.pop()
                pool = [low, pool[1], n + pool[2], total + pool[3]]
            pools.append(pool)
    yield pd.DataFrame(pools, columns=["low", "high", "n", "total"], dtype=float)


def isotonic_fit(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """The never-falling function of the score with the least squared distance from the labels.

    One row per stretch of equal values: low and high (its scores), value, and
    the low and value of the next stretch.  Rows without label or score (NaN
    included) are left out.

    Each range of scores merges its violators alone; the stretches that are
    left meet in one task.  They are the corners of a convex line through
    counts of rows and of positives, of which n rows with 0/1 labels allow
    about n^(2/3) at most.
    """
    known = labelled(df, label, score).where(~F.isnan(label) & ~F.isnan(score))
    counts = known.groupBy(F.col(score).cast("double").alias("low")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(label).cast("double").alias("total"))
    parts = (counts.select("low", F.col("low").alias("high"), "n", "total")
             .repartitionByRange("low").sortWithinPartitions("low").mapInPandas(_pooled, POOLS))
    pools = parts.repartition(1).sortWithinPartitions("low").mapInPandas(_pooled, POOLS)
    order = Window.orderBy("low")
    return (pools.select("low", "high", (F.col("total") / F.col("n")).alias("value"))
            .select("*", F.lead("low").over(order).alias("next_low"), F.lead("value").over(order).alias("next_value")))


def calibrated(df: DataFrame, fitted: DataFrame, score: str = "score") -> DataFrame:
    """``df`` with calibrated, the value of ``isotonic_fit`` at its score.

    Scores between two stretches are interpolated linearly; those beyond the
    ends get the value there.  Each stretch is joined to the buckets of scores
    that it crosses.
    """
    bucket = lambda x: F.floor(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)) * BUCKETS)
    stretch = (fitted.withColumn("first", F.col("low") == F.min("low").over(Window.partitionBy(F.lit(0))))
               .withColumn("_bucket", F.explode(F.sequence(
                   F.when(F.col("first"), 0).otherwise(bucket(F.col("low"))),
                   F.when(F.col("next_low").isNull(), BUCKETS).otherwise(bucket(F.col("next_low")))))))
    x = F.col(score)
    inside = ((F.col("_bucket") == bucket(x)) & (F.col("first") | (F.col("low") <= x))
              & (F.col("next_low").isNull() | (x < F.col("next_low"))))
    between = F.least("next_value", F.col("value") + (x - F.col("high")) / (F.col("next_low") - F.col("high"))
                      * (F.col("next_value") - F.col("value")))
    value = F.when((x <= F.col("high")) | F.col("next_low").isNull(), F.col("value")).otherwise(between)
    # scores repeat, so each distinct one is looked up once
    found = (df.where(x.isNotNull()).select(score).distinct().join(stretch, inside, "left")
             .select(F.col(score).alias("_score"), value.alias("calibrated")))
    return df.join(found, x == F.col("_score"), "left").select(*df.columns, "calibrated")
