"""Whether the clients to score resemble those that a model learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kilowatch.operators.ranks import cumulative, value_bucket

DECIMALS = 6


def feature_drift(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Null shares and the largest distance of the cumulative shares of both datasets, per feature.

    Numbers are rounded to six decimals, NaN counts as null, and text is
    ordered by code point.  A share or distance that has no rows to go by is
    null.  Values are counted first; their sums run through log-scaled buckets,
    so no task sorts a whole feature.
    """
    text = {f.name for f in rows.schema if isinstance(f.dataType, StringType)}
    number = lambda f: F.lit(None).cast("double") if f in text else F.round(F.nanvl(
        F.col(f).cast("double"), F.lit(None).cast("double")), DECIMALS)
    values = F.array(*[F.struct(F.lit(f).alias("feature"), number(f).alias("x"),
                                (F.col(f) if f in text else F.lit(None).cast("string")).alias("t")) for f in features])
    missing = F.col("x").isNull() & F.col("t").isNull()
    counts = (rows.select("dataset", F.inline(values)).groupBy("feature", "x", "t")
              .agg(F.count_if(F.col("dataset") == "train").alias("train"), F.count_if(F.col("dataset") == "test").alias("test"))
              .withColumn("bucket", value_bucket(F.coalesce("x", F.lit(0.0)))))
    known = counts.where(~missing)
    earlier = cumulative(["feature"], "bucket")
    buckets = (known.groupBy("feature", "bucket").agg(F.sum("train").alias("a"), F.sum("test").alias("b"))
               .select("feature", "bucket", (F.sum("a").over(earlier) - F.col("a")).alias("a"),
                       (F.sum("b").over(earlier) - F.col("b")).alias("b"),
                       *[F.sum(n).over(Window.partitionBy("feature")).alias(f"all_{n}") for n in "ab"]))
    inside = Window.partitionBy("feature", "bucket").orderBy("x", "t")
    share = lambda before, n: F.try_divide((F.col(before) + F.sum(n).over(inside)).cast("double"), F.col(f"all_{before}"))
    distance = (known.join(buckets, ["feature", "bucket"])
                .select("feature", F.abs(share("a", "train") - share("b", "test")).alias("d"))
                .groupBy("feature").agg(F.max("d").alias("distance")))
    nulls = counts.groupBy("feature").agg(*[
        F.try_divide(F.sum(F.when(missing, F.col(n)).otherwise(0)).cast("double"), F.sum(n)).alias(f"{n}_null_share")
        for n in ("train", "test")])
    every = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (every.join(nulls, "feature", "left").join(distance, "feature", "left")
            .select("feature", "train_null_share", "test_null_share", "distance"))
