"""Classifier evaluation over a table of labels and scores.

Every operator takes any DataFrame with a 0/1 label column and a probability
column, so it serves the hold-out evaluation and precomputed score tables alike.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5

# Buckets of the score range used to split the AUC prefix sums into windows.
AUC_BUCKETS = 4096


def labelled(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    return df.where(F.col(label).isNotNull() & F.col(score).isNotNull())


def predicted(score: str = "score", threshold: float = DEFAULT_THRESHOLD):
    return F.when(F.col(score) > F.lit(threshold), 1.0).otherwise(0.0)


def confusion_matrix(df: DataFrame, label: str = "label", score: str = "score",
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows per (label, predicted) in {0,1}x{0,1}, empty cells included."""
    spark = df.sparkSession
    counts = (labelled(df, label, score)
              .groupBy(F.col(label).cast("double").alias("label"),
                       predicted(score, threshold).alias("predicted"))
              .agg(F.count(F.lit(1)).alias("clients")))
    grid = spark.createDataFrame(
        [(a, b) for a in (0.0, 1.0) for b in (0.0, 1.0)], "label double, predicted double")
    return (grid.join(counts, ["label", "predicted"], "left")
            .select("label", "predicted",
                    F.coalesce("clients", F.lit(0).cast("bigint")).alias("clients")))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def _f1(p, r):
    return _ratio(2 * p * r, p + r)


def classification_report(df: DataFrame, label: str = "label", score: str = "score",
                          threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages.

    Undefined ratios (zero denominators) are reported as 0.
    """
    cm = confusion_matrix(df, label, score, threshold)
    cell = lambda a, b: F.sum(F.when((F.col("label") == a) & (F.col("predicted") == b),
                                     F.col("clients")).otherwise(0))
    c = cm.agg(cell(0.0, 0.0).alias("tn"), cell(0.0, 1.0).alias("fp"),
               cell(1.0, 0.0).alias("fn"), cell(1.0, 1.0).alias("tp"))
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    s0, s1 = tn + fp, fn + tp
    total = s0 + s1
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, s0)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, s1)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    wavg = lambda a, b: _ratio(a * s0 + b * s1, total)
    row = lambda name, p, r, f, s: F.struct(
        F.lit(name).alias("row"), p.cast("double").alias("precision"),
        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
        s.cast("bigint").alias("support"))
    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", null, null, _ratio(tn + tp, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), total),
    )
    return c.select(F.inline(rows))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve; tied scores earn half credit.

    Rows are first counted per distinct score (positives, negatives), then the
    negatives below each score are summed through per-bucket totals and a
    window inside each bucket, so no task holds all distinct scores.  One row:
    ``auc`` (NULL when a class is absent), ``positives``, ``negatives``.
    """
    rows = labelled(df, label, score)
    per_score = (rows.groupBy(F.col(score).cast("double").alias("_s"))
                 .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                      F.count_if(F.col(label) == 0).alias("_neg"))
                 .withColumn("_b", F.floor(F.col("_s") * AUC_BUCKETS)))
    per_bucket = per_score.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    before = per_bucket.withColumn(
        "_neg_before_bucket",
        F.sum("_bneg").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    inside = (Window.partitionBy("_b").orderBy("_s")
              .rowsBetween(Window.unboundedPreceding, -1))
    credit = (per_score.join(before.select("_b", "_neg_before_bucket"), "_b")
              .withColumn("_neg_below",
                          F.coalesce("_neg_before_bucket", F.lit(0))
                          + F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
              .agg(F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0))
                   .alias("_credit"),
                   F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives")))
    pn = F.col("positives") * F.col("negatives")
    return credit.select(
        F.when(pn > 0, F.col("_credit") / pn).alias("auc"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"))


def approx_roc_auc(df: DataFrame, label: str = "label", score: str = "score",
                   num_bins: int = 1000) -> DataFrame:
    """AUC from MLlib's down-sampled ROC curve (at most ``num_bins`` points)."""
    spark: SparkSession = df.sparkSession
    rows = labelled(df, label, score).select(
        F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("raw"))
    counts = rows.agg(F.count_if(F.col("label") == 1).alias("positives"),
                      F.count_if(F.col("label") == 0).alias("negatives")).first()
    pos, neg = int(counts["positives"]), int(counts["negatives"])
    auc = None
    if pos > 0 and neg > 0:
        auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                            metricName="areaUnderROC",
                                            numBins=num_bins).evaluate(rows)
    return spark.createDataFrame([(auc, pos, neg)],
                                 "auc double, positives bigint, negatives bigint")


def threshold_tradeoff(df: DataFrame, yearly_loss: float, inspection_cost: float) -> DataFrame:
    """Suspects, confirmed frauds, precision, recall and net gain for every distinct score as threshold.

    As for the AUC, the rows above a score are summed through buckets of scores.
    """
    known = labelled(df).where(~F.isnan("score") & ~F.isnan("label"))
    per_score = (known.groupBy(F.col("score").alias("threshold"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("f"))
                 .withColumn("bucket", F.floor(F.col("threshold") * AUC_BUCKETS)))
    higher = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("bucket").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (per_score.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
               .select("bucket", F.sum("n").over(higher).alias("higher_n"), F.sum("f").over(higher).alias("higher_f")))
    above = lambda name: (F.coalesce(f"higher_{name}", F.lit(0)) + F.coalesce(F.sum(name).over(inside), F.lit(0)))
    frauds = per_score.select(F.sum("f")).scalar()
    return (per_score.join(buckets, "bucket")
            .select("threshold", above("n").alias("suspects"), above("f").alias("frauds"))
            .withColumns({"precision": _ratio(F.col("frauds"), F.col("suspects")), "recall": _ratio(F.col("frauds"), frauds),
                          "net": yearly_loss * F.col("frauds") - inspection_cost * F.col("suspects")}))
