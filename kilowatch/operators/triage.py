"""Inspection planning from fraud probabilities: tiers, suspects, costs, bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.operators.evaluation import DEFAULT_THRESHOLD
from kilowatch.operators.quantiles import exact_percentiles

# Inspection tiers by probability: above 0.7 inspect first ('high'), above 0.5
# investigate ('medium'), above 0.3 keep watching ('watch'); a boundary value
# belongs to the lower tier.
TIER_CUTS = (("high", 0.7), ("medium", 0.5), ("watch", 0.3))
NO_TIER = "none"
TIER_ORDER = [name for name, _ in TIER_CUTS] + [NO_TIER]

# Financial assumptions of the inspection estimate: share of suspects confirmed
# as fraud, yearly loss recovered per confirmed fraud, cost of one inspection.
CONFIRMATION_RATE = 0.62
YEARLY_LOSS = 500.0
INSPECTION_COST = 50.0


def scored(df: DataFrame, score: str = "score") -> DataFrame:
    return df.where(F.col(score).isNotNull())


def tier(score: str = "score", cuts=TIER_CUTS):
    expr = None
    for name, cut in cuts:
        cond = F.col(score) > F.lit(cut)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(NO_TIER)


def under_surveillance(score: str = "score"):
    """Whether a client belongs to tier 'watch'."""
    return (F.col(score) > dict(TIER_CUTS)["watch"]) & (F.col(score) <= dict(TIER_CUTS)["medium"])


def triage(df: DataFrame, score: str = "score",
           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Tier and suspect flag for every scored client."""
    return scored(df, score).select(
        "client_id", F.col(score).alias("score"), tier(score).alias("tier"),
        (F.col(score) > F.lit(threshold)).alias("suspect"))


def tier_counts(df: DataFrame, score: str = "score") -> DataFrame:
    """Clients and share per tier; all tiers present."""
    spark = df.sparkSession
    rows = scored(df, score)
    counts = rows.groupBy(tier(score).alias("tier")).agg(F.count(F.lit(1)).alias("n"))
    tiers = spark.createDataFrame([(t,) for t in TIER_ORDER], "tier string")
    total = rows.select(F.count(F.lit(1))).scalar()
    return (tiers.join(counts, "tier", "left")
            .select("tier", F.coalesce("n", F.lit(0)).cast("bigint").alias("clients"))
            .withColumn("share", F.try_divide(F.col("clients").cast("double"), total)))


def suspect_summary(df: DataFrame, score: str = "score",
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return scored(df, score).agg(
        F.lit(float(threshold)).alias("threshold"),
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col(score) > F.lit(threshold)).alias("suspects"),
    ).withColumn("share", F.try_divide(F.col("suspects").cast("double"), F.col("scored")))


def inspection_roi(df: DataFrame, score: str = "score",
                   threshold: float = DEFAULT_THRESHOLD,
                   confirmation_rate: float = CONFIRMATION_RATE,
                   yearly_loss: float = YEARLY_LOSS,
                   inspection_cost: float = INSPECTION_COST) -> DataFrame:
    """Recovery, cost, net benefit and ROI of inspecting every suspect."""
    s = suspect_summary(df, score, threshold)
    return (s.select("suspects")
            .withColumn("recovery", F.col("suspects") * F.lit(confirmation_rate)
                        * F.lit(yearly_loss))
            .withColumn("cost", F.col("suspects") * F.lit(inspection_cost))
            .withColumn("net", F.col("recovery") - F.col("cost"))
            .withColumn("roi", F.when(F.col("cost") != 0, F.col("net") / F.col("cost"))))


def histogram(df: DataFrame, value: str = "score", bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins over the observed range.

    The last bin is closed; a constant column spans value +- 0.5.  The range
    enters every row as a scalar subquery, so no table is joined or collected.
    """
    spark = df.sparkSession
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("x"))
    mn = vals.select(F.min("x")).scalar()
    mx = vals.select(F.max("x")).scalar()
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
    width = (hi - lo) / F.lit(bins)
    counts = (vals.select(F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins))
                          .cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def summary(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of ``value`` per group."""
    v = F.col(value).cast("double")
    out = exact_percentiles(df, keys, value, [0.25, 0.5, 0.75], extra_aggs=[
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max")])
    return out.select(*keys, "count", "mean", "std", "min",
                      F.col("p0").alias("q25"), F.col("p1").alias("q50"),
                      F.col("p2").alias("q75"), "max")


def top_k(df: DataFrame, k: int, score: str = "score") -> DataFrame:
    """The k highest scores, ties by client_id, with their 1-based rank."""
    top = scored(df, score).orderBy(F.col(score).desc(), F.col("client_id").asc()).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col("client_id").asc())
    return top.withColumn("rank", F.row_number().over(w))


def tier_rises(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Clients whose tier by ``current`` scores is higher than by ``previous`` ones.

    A client without a previous score had no tier.  NaN counts as no score.
    """
    before = previous.select("client_id", F.when(~F.isnan("score"), F.col("score")).alias("previous_score"))
    level = lambda score: sum(F.coalesce((F.col(score) > cut).cast("int"), F.lit(0)) for _, cut in TIER_CUTS)
    return (current.where(F.col("score").isNotNull() & ~F.isnan("score")).select("client_id", "score")
            .join(before, "client_id", "left").where(level("score") > level("previous_score"))
            .select("client_id", "previous_score", "score", tier("previous_score").alias("previous_tier"),
                    tier("score").alias("tier")))


def score_measures(df: DataFrame, name: str, bins: int = 50) -> DataFrame:
    """Number, mean, shares above the tier cuts and shares per bin of the scores, as (measure, ``name``).

    Scores outside 0 to 1 are ignored.  Without scores every measure but their number is NULL.
    """
    x = F.col("score")
    share = lambda wanted: F.try_divide(F.count_if(wanted).cast("double"), F.count(x))
    measures = {"scored": F.count(x).cast("double"), "mean": F.avg(x)}
    measures |= {f"above_{cut}": share(x > cut) for _, cut in reversed(TIER_CUTS)}
    measures |= {f"bin_{k}": share((x >= (k - 1) / bins) & (x < k / bins if k < bins else x <= 1))
                 for k in range(1, bins + 1)}
    return (df.where(x.between(0, 1))
            .agg(F.map_from_arrays(F.array(*map(F.lit, measures)), F.array(*measures.values())).alias("m"))
            .select(F.explode("m").alias("measure", name)))


def score_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """The measures of two scoring runs side by side."""
    return (score_measures(previous, "previous").join(score_measures(current, "current"), "measure")
            .withColumn("change", F.col("current") - F.col("previous")))
