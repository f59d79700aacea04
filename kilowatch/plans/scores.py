"""Jobs over a table of fraud scores: evaluation, triage and inspection plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch.operators import audits, calibration, history
from kilowatch.operators import evaluation as ev
from kilowatch.operators import triage as tr
from kilowatch.operators.features import with_invoice_day
from kilowatch.functions.measures import total_consumption
from kilowatch.session import job_dir
from kilowatch.sources.tables import (read_clients, read_previous_scores, read_raw, read_scores, replace_submission,
                                     replace_table)

TOP_SUSPECTS = 100


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(read_scores(spark, data_dir))


CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT label, CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS predicted
           FROM client_scores WHERE label IS NOT NULL AND score IS NOT NULL),
g AS (SELECT * FROM (VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) t(label, predicted))
SELECT CAST(g.label AS DOUBLE) AS label, CAST(g.predicted AS DOUBLE) AS predicted,
       CAST(count(s.label) AS BIGINT) AS clients
FROM g LEFT JOIN s ON s.label = g.label AND s.predicted = g.predicted
GROUP BY g.label, g.predicted"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(read_scores(spark, data_dir))


CLASSIFICATION_REPORT_SQL = """
WITH s AS (SELECT label, CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS pred
           FROM client_scores WHERE label IS NOT NULL AND score IS NOT NULL),
c AS (SELECT count_if(label = 0 AND pred = 0) AS tn, count_if(label = 0 AND pred = 1) AS fp,
             count_if(label = 1 AND pred = 0) AS fn, count_if(label = 1 AND pred = 1) AS tp FROM s),
m AS (SELECT *, tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n,
        coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
        coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(fn + tp, 0), 0) AS r1
      FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
                coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tn + tp) / nullif(n, 0), 0), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0),
  CAST(n AS BIGINT) FROM f"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(read_scores(spark, data_dir))


ROC_AUC_SQL = """
WITH s AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
           FROM client_scores WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY score),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
       CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM c"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.approx_roc_auc(read_scores(spark, data_dir))


def suspect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.suspect_summary(read_scores(spark, data_dir))


SUSPECT_SUMMARY_SQL = """
SELECT 0.5 AS threshold, CAST(count(*) AS BIGINT) AS scored,
       CAST(count_if(score > 0.5) AS BIGINT) AS suspects,
       count_if(score > 0.5) / nullif(count(*), 0) AS share
FROM client_scores WHERE score IS NOT NULL"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.summary(tr.scored(read_scores(spark, data_dir)), "score")


SCORE_SUMMARY_SQL = """
SELECT CAST(count(score) AS BIGINT) AS count, avg(score) AS mean, stddev_samp(score) AS std,
       min(score) AS min, quantile_cont(score, 0.25) AS q25, quantile_cont(score, 0.5) AS q50,
       quantile_cont(score, 0.75) AS q75, max(score) AS max
FROM client_scores WHERE score IS NOT NULL"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.histogram(read_scores(spark, data_dir), "score", 50)


SCORE_HISTOGRAM_SQL = """
WITH r AS (SELECT CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
                  CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
           FROM client_scores WHERE score IS NOT NULL),
b AS (SELECT CAST(least(floor((score - lo) / ((hi - lo) / 50)) + 1, 50) AS INTEGER) AS bin
      FROM client_scores, r WHERE score IS NOT NULL),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS lower, lo + g.bin * ((hi - lo) / 50) AS upper,
       CAST(count(b.bin) AS BIGINT) AS rows
FROM g CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, lo, hi"""


def rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed fraud rate of training clients beside the predicted test rate."""
    train = (read_raw(spark, data_dir, "client_train")
             .where(F.col("target").isNotNull())
             .groupBy("client_id").agg(F.max("target").alias("target"))
             .agg(F.count(F.lit(1)).alias("clients"), F.avg("target").alias("rate"))
             .select(F.lit("train_observed").alias("measure"), "clients", "rate"))
    test_ids = read_raw(spark, data_dir, "client_test").select("client_id").distinct()
    scores = tr.scored(read_scores(spark, data_dir)).select("client_id", "score")
    test = (test_ids.join(scores, "client_id")
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.avg((F.col("score") > ev.DEFAULT_THRESHOLD).cast("double")).alias("rate"))
            .select(F.lit("test_predicted").alias("measure"), "clients", "rate"))
    return train.unionByName(test)


RATE_COMPARISON_SQL = """
SELECT 'train_observed' AS measure, CAST(count(*) AS BIGINT) AS clients, avg(target) AS rate
FROM (SELECT client_id, max(target) AS target FROM client_train
      WHERE target IS NOT NULL GROUP BY client_id)
UNION ALL
SELECT 'test_predicted', CAST(count(*) AS BIGINT), avg(CASE WHEN s.score > 0.5 THEN 1.0 ELSE 0.0 END)
FROM (SELECT DISTINCT client_id FROM client_test) c
JOIN client_scores s ON s.client_id = c.client_id WHERE s.score IS NOT NULL"""


def inspection_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.inspection_roi(read_scores(spark, data_dir))


INSPECTION_ROI_SQL = """
SELECT CAST(n AS BIGINT) AS suspects, n * 0.62 * 500 AS recovery, n * 50.0 AS cost,
       n * 0.62 * 500 - n * 50.0 AS net,
       CASE WHEN n > 0 THEN (n * 0.62 * 500 - n * 50.0) / (n * 50.0) END AS roi
FROM (SELECT count_if(score > 0.5) AS n FROM client_scores WHERE score IS NOT NULL)"""


def risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.tier_counts(read_scores(spark, data_dir))


_TIER_SQL = """CASE WHEN score > 0.7 THEN 'high' WHEN score > 0.5 THEN 'medium'
     WHEN score > 0.3 THEN 'watch' ELSE 'none' END"""

RISK_TIER_COUNTS_SQL = f"""
WITH t AS (SELECT {_TIER_SQL} AS tier FROM client_scores WHERE score IS NOT NULL),
g AS (SELECT * FROM (VALUES ('high'), ('medium'), ('watch'), ('none')) v(tier))
SELECT g.tier, CAST(count(t.tier) AS BIGINT) AS clients,
       count(t.tier) / (SELECT nullif(count(*), 0) FROM t) AS share
FROM g LEFT JOIN t ON t.tier = g.tier GROUP BY g.tier"""


def top_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    top = tr.top_k(read_scores(spark, data_dir), TOP_SUSPECTS)
    return top.select(F.col("rank").cast("int"), "client_id", "score", "label")


TOP_SUSPECTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC, client_id) AS INTEGER) AS rank,
       client_id, score, label
FROM client_scores WHERE score IS NOT NULL
ORDER BY score DESC, client_id LIMIT 100"""


def inspection_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier every scored client and write the prioritised inspection list."""
    path = job_dir(spark, data_dir, "inspection_list")
    return replace_table(tr.triage(read_scores(spark, data_dir)), path, "tier") \
        .select("client_id", "score", "tier", "suspect")


INSPECTION_TRIAGE_SQL = f"""
SELECT client_id, score, {_TIER_SQL} AS tier, score > 0.5 AS suspect
FROM client_scores WHERE score IS NOT NULL"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the scores from a mergeable quantile sketch."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    s = tr.scored(read_scores(spark, data_dir))
    approx = s.agg(F.percentile_approx("score", probs, 10000).alias("q"))
    return approx.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))))


def suspects_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored test clients, suspects and high-priority clients per area."""
    clients = (read_clients(spark, data_dir, ("test",))
               .dropDuplicates(["client_id"]).select("client_id", "region", "disrict"))
    scores = tr.scored(read_scores(spark, data_dir)).select("client_id", "score")
    return (clients.join(scores, "client_id")
            .groupBy("region", "disrict")
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.count_if(F.col("score") > ev.DEFAULT_THRESHOLD).alias("suspects"),
                 F.count_if(F.col("score") > 0.7).alias("high"),
                 F.avg("score").alias("mean_score")))


SUSPECTS_BY_REGION_SQL = """
SELECT c.region, c.disrict, CAST(count(*) AS BIGINT) AS scored,
       CAST(count_if(s.score > 0.5) AS BIGINT) AS suspects,
       CAST(count_if(s.score > 0.7) AS BIGINT) AS high, avg(s.score) AS mean_score
FROM (SELECT DISTINCT ON (client_id) client_id, region, disrict FROM client_test) c
JOIN client_scores s ON s.client_id = c.client_id
WHERE s.score IS NOT NULL GROUP BY c.region, c.disrict"""


def submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct test client with its score (NULL when unscored)."""
    ids = read_raw(spark, data_dir, "client_test").select("client_id").distinct()
    scores = read_scores(spark, data_dir).select("client_id", F.col("score").alias("target"))
    return ids.join(scores, "client_id", "left")


def export_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the submission CSV (header client_id,target), replacing an earlier one."""
    path = job_dir(spark, data_dir, "submission_from_scores")
    return replace_submission(submission(spark, data_dir), path)


EXPORT_SUBMISSION_SQL = """
SELECT c.client_id, s.score AS target
FROM (SELECT DISTINCT client_id FROM client_test) c
LEFT JOIN client_scores s ON s.client_id = c.client_id"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last ten submission rows in client id order."""
    sub = submission(spark, data_dir)
    head = sub.orderBy(F.col("client_id").asc()).limit(10)
    tail = sub.orderBy(F.col("client_id").desc()).limit(10)
    w_head = Window.orderBy(F.col("client_id").asc())
    w_tail = Window.orderBy(F.col("client_id").asc())
    return (head.select(F.lit("head").alias("part"),
                        F.row_number().over(w_head).cast("int").alias("position"),
                        "client_id", "target")
            .unionByName(tail.select(F.lit("tail").alias("part"),
                                     F.row_number().over(w_tail).cast("int").alias("position"),
                                     "client_id", "target")))


PREVIEW_ROWS_SQL = """
WITH s AS (SELECT c.client_id, sc.score AS target
           FROM (SELECT DISTINCT client_id FROM client_test) c
           LEFT JOIN client_scores sc ON sc.client_id = c.client_id),
h AS (SELECT * FROM s ORDER BY client_id LIMIT 10),
t AS (SELECT * FROM s ORDER BY client_id DESC LIMIT 10)
SELECT 'head' AS part, CAST(row_number() OVER (ORDER BY client_id) AS INTEGER) AS position,
       client_id, target FROM h
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY client_id) AS INTEGER), client_id, target FROM t"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the scores beside that of the previous scoring run."""
    return tr.score_drift(read_previous_scores(spark, data_dir), read_scores(spark, data_dir))


SCORE_DRIFT_SQL = """
WITH s AS (SELECT 'previous' AS run, score FROM client_scores_previous
           UNION ALL SELECT 'current', score FROM client_scores),
u AS (SELECT * FROM s WHERE score >= 0 AND score <= 1),
m AS (SELECT 'scored' AS measure, run, CAST(count(*) AS DOUBLE) AS v FROM u GROUP BY run
      UNION ALL SELECT 'mean', run, avg(score) FROM u GROUP BY run
      UNION ALL SELECT 'above_' || c, run, avg(CAST(score > CAST(c AS DOUBLE) AS INTEGER))
                FROM u, (VALUES ('0.3'), ('0.5'), ('0.7')) t(c) GROUP BY run, c
      UNION ALL SELECT 'bin_' || k, run, avg(CAST(
                  score >= (k - 1) / 50 AND (score < k / 50 OR k = 50) AS INTEGER))
                FROM u, range(1, 51) t(k) GROUP BY run, k)
SELECT measure, max(v) FILTER (run = 'previous') AS previous, max(v) FILTER (run = 'current') AS current,
       max(v) FILTER (run = 'current') - max(v) FILTER (run = 'previous') AS change
FROM m GROUP BY measure"""


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each possible suspect threshold would catch, miss and earn."""
    return ev.threshold_tradeoff(read_scores(spark, data_dir), tr.YEARLY_LOSS, tr.INSPECTION_COST)


THRESHOLD_TRADEOFF_SQL = """
WITH s AS (SELECT score, count(*) AS n, count_if(label = 1) AS f FROM client_scores
           WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY score),
c AS (SELECT score, coalesce(sum(n) OVER w, 0) AS suspects, coalesce(sum(f) OVER w, 0) AS frauds, sum(f) OVER () AS total
      FROM s WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT score AS threshold, CAST(suspects AS BIGINT) AS suspects, CAST(frauds AS BIGINT) AS frauds,
       coalesce(frauds / nullif(suspects, 0), 0) AS precision, coalesce(frauds / nullif(total, 0), 0) AS recall,
       CAST(500 * frauds - 50 * suspects AS DOUBLE) AS net
FROM c"""


def risk_tier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose inspection priority rose since the previous scoring run."""
    return tr.tier_rises(read_scores(spark, data_dir), read_previous_scores(spark, data_dir))


RISK_TIER_ALERTS_SQL = """
WITH t AS (SELECT c.client_id, p.score AS previous_score, c.score,
             CASE WHEN p.score > 0.7 THEN 3 WHEN p.score > 0.5 THEN 2 WHEN p.score > 0.3 THEN 1 ELSE 0 END AS a,
             CASE WHEN c.score > 0.7 THEN 3 WHEN c.score > 0.5 THEN 2 WHEN c.score > 0.3 THEN 1 ELSE 0 END AS b
           FROM client_scores c LEFT JOIN client_scores_previous p USING (client_id))
SELECT client_id, previous_score, score, ['none', 'watch', 'medium', 'high'][a + 1] AS previous_tier,
       ['none', 'watch', 'medium', 'high'][b + 1] AS tier
FROM t WHERE b > a"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score with the probability of fraud that known outcomes give it; the fitted values are saved."""
    scores = read_scores(spark, data_dir)
    fitted = replace_table(calibration.isotonic_fit(scores), job_dir(spark, data_dir, "calibration"))
    known = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).select("client_id", "score")
    return calibration.calibrated(known, fitted)


def random_audits(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A tenth of the clients of tier 'watch', drawn at random in proportion to their scores, as a written list."""
    pool = read_scores(spark, data_dir).where(tr.under_surveillance()).select("client_id", "score")
    drawn = audits.weighted_draw(pool, "score", "client_id", most_weight=ev.DEFAULT_THRESHOLD, seed=seed)
    return replace_table(drawn.select("client_id", "draw", "score"), job_dir(spark, data_dir, "random_audits"))


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both scoring runs into the stored history of inspection tiers, and return it."""
    path = job_dir(spark, data_dir, "tier_history")
    for run, scores in enumerate((read_previous_scores(spark, data_dir), read_scores(spark, data_dir)), 1):
        history.merge_run(scores, path, run)
    return history.tier_history(history.read_changes(spark, path))


TIER_HISTORY_SQL = """
WITH t AS (SELECT run, client_id, CASE WHEN score > 0.7 THEN 'high' WHEN score > 0.5 THEN 'medium'
                                       WHEN score > 0.3 THEN 'watch' ELSE 'none' END AS tier
           FROM (SELECT 1 AS run, client_id, score FROM client_scores_previous
                 UNION ALL SELECT 2, client_id, score FROM client_scores) WHERE score IS NOT NULL),
p AS (SELECT client_id, max(tier) FILTER (run = 1) AS a, max(tier) FILTER (run = 2) AS b FROM t GROUP BY client_id)
SELECT client_id, a AS tier, 1 AS from_run, CASE WHEN a IS DISTINCT FROM b THEN 2 END AS until_run FROM p WHERE a IS NOT NULL
UNION ALL SELECT client_id, b, 2, NULL FROM p WHERE b IS NOT NULL AND a IS DISTINCT FROM b"""


#: The fields of a bill in a suspect's dossier; within a date, bills are sorted by the later ones.
BILL = ["invoice_date", "counter_number", "counter_type", "old_index", "new_index", "months_number",
        "total_consumption", "reading_remarque"]


def suspect_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority, client data and all bills, newest first, of every suspect among the test clients.

    Only the suspects' bills are gathered.  A dossier lists all bills of its
    client, so one row holds as many as the client has.
    """
    suspects = (read_scores(spark, data_dir).where((F.col("score") > ev.DEFAULT_THRESHOLD) & ~F.isnan("score"))
                .select("client_id", "score", tr.tier().alias("tier"))
                .join(read_clients(spark, data_dir, ("test",)).dropDuplicates(["client_id"])
                      .select("client_id", "disrict", "client_catg", "region"), "client_id"))
    invoices = read_raw(spark, data_dir, "invoice_test")
    usable = with_invoice_day(invoices.join(suspects.select("client_id"), "client_id", "left_semi")).distinct()
    bill = F.struct(F.col("invoice_day").alias("invoice_date"), *[
        (total_consumption() if name == "total_consumption" else F.col(name)).alias(name) for name in BILL[1:]])
    # days before a far date put the newest first and missing dates last
    age = F.coalesce(-F.unix_date("invoice_day"), F.lit(2**31 - 1)).alias("age")
    bills = (usable.groupBy("client_id").agg(F.array_sort(F.collect_list(F.struct(age, bill.alias("bill")))).alias("sorted"))
             .select("client_id", F.col("sorted.bill").alias("bills")))
    none = F.array().cast(bills.schema["bills"].dataType)
    dossiers = suspects.join(bills, "client_id", "left").select(
        "client_id", "score", "tier", "disrict", "client_catg", "region", F.coalesce("bills", none).alias("bills"))
    return replace_table(dossiers, job_dir(spark, data_dir, "dossiers"))
