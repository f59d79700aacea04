"""Modelling jobs: preprocessing fits, split, boosted trees, scoring.

Persistent outputs live below ``job_dir(spark, data_dir)``:
  model_input/          the 51-feature table of both datasets
  preprocessed/         encoded, imputed and scaled features
  model/                the refitted classifier and its preprocessing state
  holdout/              the validation model and validation scores
  submission/           CSV client_id,target for the test clients
  importances/          feature importance table of the refitted model
  scores/               scores written by score_new_clients
  boosted_trees/        trees of fit_boosted_trees, for scoring, and their validation
  ensemble/             models and quality of ensemble_scores
  balanced_training/    training clients with synthetic frauds
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch.operators import balance, boosting, ensemble
from kilowatch.operators import evaluation as ev
from kilowatch.operators import model as mdl
from kilowatch.operators import preprocess as pp
from kilowatch.operators.features import MODEL_FEATURES
from kilowatch.operators.split import stratified_split
from kilowatch.plans.features import MODEL_INPUT_COLUMNS, build_model_input, model_input_snapshot
from kilowatch.plans.sql_common import model_input_sql
from kilowatch.session import job_dir, path_exists, stored
from kilowatch.sources.tables import (read_clients, read_invoices, read_raw, replace_submission,
                                     replace_table)
from kilowatch.operators import features as feat


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.category_vocabulary(build_model_input(spark, data_dir))


_VOCABULARY_CTE = """, voc AS (
SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code,
       CAST(count_if(dataset = 'train') AS BIGINT) AS train_clients,
       CAST(count_if(dataset = 'test') AS BIGINT) AS test_clients
FROM (SELECT coalesce(counter_type_mode, 'UNKNOWN') AS value, dataset FROM mi) v
GROUP BY value)"""

CATEGORY_VOCABULARY_SQL = model_input_sql(_VOCABULARY_CTE + "\nSELECT * FROM voc")

# Training rows with the meter type replaced by its code, all features double.
_ENCODED_TRAIN_CTE = _VOCABULARY_CTE + """, enc AS (
SELECT """ + ", ".join(
    "CAST(voc.code AS DOUBLE) AS counter_type_mode" if f == "counter_type_mode"
    else f"CAST({f} AS DOUBLE) AS {f}" for f in MODEL_FEATURES) + """
FROM mi JOIN voc ON voc.value = coalesce(mi.counter_type_mode, 'UNKNOWN')
WHERE mi.dataset = 'train'),
med AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST(count({f}) AS BIGINT) AS non_null, "
    f"coalesce(quantile_cont({f}, 0.5), 0.0) AS median FROM enc" for f in MODEL_FEATURES) + ")"

TRAIN_FEATURE_MEDIANS_SQL = model_input_sql(_ENCODED_TRAIN_CTE + "\nSELECT * FROM med")

_IMPUTED_TRAIN_CTE = _ENCODED_TRAIN_CTE + """, imp AS (
SELECT """ + ", ".join(
    f"coalesce({f}, (SELECT median FROM med WHERE feature = '{f}')) AS {f}"
    for f in MODEL_FEATURES) + """ FROM enc),
sc AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS std, "
    f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale FROM imp"
    for f in MODEL_FEATURES) + ")"

SCALING_STATISTICS_SQL = model_input_sql(_IMPUTED_TRAIN_CTE + "\nSELECT * FROM sc")

PREPROCESS_FEATURES_SQL = model_input_sql(_IMPUTED_TRAIN_CTE + """
SELECT mi.dataset, mi.client_id, mi.target, """ + ", ".join(
    (f"(coalesce(CAST(coalesce(voc.code, (SELECT count(*) FROM voc)) AS DOUBLE), "
     f"(SELECT median FROM med WHERE feature = '{f}')) "
     if f == "counter_type_mode" else
     f"(coalesce(CAST(mi.{f} AS DOUBLE), (SELECT median FROM med WHERE feature = '{f}')) ")
    + f"- (SELECT mean FROM sc WHERE feature = '{f}')) "
    f"/ (SELECT scale FROM sc WHERE feature = '{f}') AS {f}"
    for f in MODEL_FEATURES) + """
FROM mi LEFT JOIN voc ON voc.value = coalesce(mi.counter_type_mode, 'UNKNOWN')""")


def _encoded_train(spark, data_dir):
    mi = model_input_snapshot(spark, data_dir)
    return pp.encode(mi.where(F.col("dataset") == "train"), pp.category_vocabulary(mi))


def train_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each model feature over training clients (0 without values)."""
    return pp.fit_medians(_encoded_train(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians from a mergeable quantile sketch, for very large inputs."""
    train = _encoded_train(spark, data_dir)
    long = train.select(*[F.col(f).cast("double") for f in MODEL_FEATURES]) \
        .unpivot([], MODEL_FEATURES, "feature", "value")
    return (long.groupBy("feature")
            .agg(F.count("value").alias("non_null"),
                 F.percentile_approx("value", 0.5, 10000).alias("median"))
            .select("feature", "non_null",
                    F.coalesce("median", F.lit(0.0)).cast("double").alias("median")))


def scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _encoded_train(spark, data_dir)
    medians = {r["feature"]: float(r["median"]) for r in pp.fit_medians(train).collect()}
    return pp.fit_scaling(pp.impute(train, medians))


def _fit_and_transform(spark, data_dir, mi):
    state, _ = pp.fit(mi)
    return state, state.transform(mi).select(*MODEL_INPUT_COLUMNS)


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded, imputed and standardised features of both datasets.

    The fitted vocabulary, medians, means and scales are saved beside the
    table so that later scoring applies exactly the same transform.
    """
    mi = model_input_snapshot(spark, data_dir)
    state, out = _fit_and_transform(spark, data_dir, mi)
    state.save(spark, job_dir(spark, data_dir, "preprocessing"))
    path = job_dir(spark, data_dir, "preprocessed")
    return replace_table(out, path, "dataset")


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled training clients assigned to 'train' or 'validation'."""
    clients = (read_raw(spark, data_dir, "client_train")
               .dropDuplicates(["client_id"]).select("client_id", "target"))
    return stratified_split(clients)


def _labelled_train(pre: DataFrame) -> DataFrame:
    return pre.where((F.col("dataset") == "train") & F.col("target").isNotNull())


def _metrics(scored: DataFrame) -> DataFrame:
    """Hold-out metrics as (metric, value) rows from (target, probability)."""
    rows = scored.select(F.col("target").alias("label"), F.col("probability").alias("score"))
    auc = ev.roc_auc(rows).select(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"))
    rep = ev.classification_report(rows)
    pick = lambda row, col, name: rep.where(F.col("row") == row) \
        .select(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
    parts = [auc, pick("accuracy", "f1", "accuracy")]
    for cls in ("0", "1"):
        for col in ("precision", "recall", "f1", "support"):
            parts.append(pick(cls, col, f"{col}_{cls}"))
    parts += [pick("macro avg", "f1", "macro_f1"), pick("weighted avg", "f1", "weighted_f1")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _holdout(spark: SparkSession, data_dir: str, pre: DataFrame):
    """Split, fit on the training part and return the fitted validation model."""
    parts = stratified_split(_labelled_train(pre))
    model = mdl.fit(parts.where(F.col("part") == "train"))
    return model, parts.where(F.col("part") == "validation")


def _report_holdout(spark: SparkSession, data_dir: str, model, valid: DataFrame) -> DataFrame:
    """Save the validation model, its validation scores and the metric table."""
    base = job_dir(spark, data_dir, "holdout")
    model.write().overwrite().save(f"{base}/model")
    return _report_quality(mdl.score(model, valid, keep=("client_id", "target")), base)


def _report_quality(scores: DataFrame, base: str) -> DataFrame:
    """Save (client_id, target, probability) of the validation clients and the metrics over them."""
    spark = scores.sparkSession
    scores.write.mode("overwrite").parquet(f"{base}/validation_scores")
    stored = spark.read.parquet(f"{base}/validation_scores")
    _metrics(stored).write.mode("overwrite").parquet(f"{base}/metrics")
    return spark.read.parquet(f"{base}/metrics")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 80% of labelled clients per class and report validation quality."""
    pre = preprocess_features(spark, data_dir)
    model, valid = _holdout(spark, data_dir, pre)
    return _report_holdout(spark, data_dir, model, valid)


def _save_importances(spark, model, path):
    imp = spark.createDataFrame(mdl.importances(model), "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = imp.withColumn("rank", F.row_number().over(order).cast("int"))
    ranked.coalesce(1).write.mode("overwrite").parquet(path)


def train_and_score_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, refit on all labelled clients and score every test client.

    Writes the validation report, the refitted model with its preprocessing
    state, the importance table and the submission CSV (client_id,target).
    """
    pre = preprocess_features(spark, data_dir)
    model, valid = _holdout(spark, data_dir, pre)
    _report_holdout(spark, data_dir, model, valid)
    refit = mdl.fit(_labelled_train(pre))
    model_dir = job_dir(spark, data_dir, "model")
    refit.write().overwrite().save(f"{model_dir}/classifier")
    pp.FittedPreprocessing.load(spark, job_dir(spark, data_dir, "preprocessing")) \
        .save(spark, f"{model_dir}/preprocessing")
    _save_importances(spark, refit, job_dir(spark, data_dir, "importances"))
    test = pre.where(F.col("dataset") == "test")
    sub = mdl.score(refit, test).select("client_id", F.col("probability").alias("target"))
    path = job_dir(spark, data_dir, "submission")
    return replace_submission(sub, path)


def _saved_model_dir(spark, data_dir):
    model_dir = job_dir(spark, data_dir, "model")
    if not path_exists(spark, f"{model_dir}/classifier"):  # run the end-to-end job first
        train_and_score_clients(spark, data_dir)
    return model_dir


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refitted model's importances, ranked (written by train_and_score_clients)."""
    _saved_model_dir(spark, data_dir)
    return spark.read.parquet(job_dir(spark, data_dir, "importances")) \
        .select("feature", "importance", "rank")


def fit_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all preprocessed labelled clients and save it.

    Returns one row describing the saved model.
    """
    pre = preprocess_features(spark, data_dir)
    labelled = _labelled_train(pre)
    model = mdl.fit(labelled)
    path = job_dir(spark, data_dir, "fitted_model")
    model.write().overwrite().save(path)
    gbt = model.stages[-1]
    return labelled.agg(F.count(F.lit(1)).alias("training_clients")).select(
        F.lit(path).alias("model_path"), F.lit(gbt.getNumTrees).alias("trees"),
        F.lit(len(MODEL_FEATURES)).alias("features"), "training_clients")


def score_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test clients with the saved model and preprocessing state."""
    model_dir = _saved_model_dir(spark, data_dir)
    model = PipelineModel.load(f"{model_dir}/classifier")
    state = pp.FittedPreprocessing.load(spark, f"{model_dir}/preprocessing")
    mi = feat.model_input(read_clients(spark, data_dir, ("test",)),
                          read_invoices(spark, data_dir, ("test",)))
    rows = state.transform(mi)
    scores = mdl.score(model, rows).select("client_id", F.col("probability").alias("score"))
    path = job_dir(spark, data_dir, "scores")
    return replace_table(scores, path)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with Newton leaf values and return them, one row per node.

    The model is saved for ``boosting.score``, with the preprocessing of its
    inputs.  A second one, fitted beside it on 80% of the clients, is
    validated on the others.
    """
    pre = preprocess_features(spark, data_dir)
    parts = stored(stratified_split(_labelled_train(pre)).withColumn("held_out", (F.col("part") == "validation").cast("int")),
                   "split-clients")
    final, validated = boosting.fit(parts, MODEL_FEATURES, part="held_out", left_out=(None, 1))
    base = job_dir(spark, data_dir, "boosted_trees")
    final.save(f"{base}/model")
    validated.save(f"{base}/holdout/model")
    pp.FittedPreprocessing.load(spark, job_dir(spark, data_dir, "preprocessing")).save(spark, f"{base}/preprocessing")
    scored = boosting.score([validated], parts.where("held_out = 1"), MODEL_FEATURES, ["client_id", "target"])
    _report_quality(scored.select("client_id", "target", F.col("probabilities")[0].alias("probability")), f"{base}/holdout")
    return boosting.BoostedTrees.load(spark, f"{base}/model").trees


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all clients by boosted trees, a forest and a combination learned from unseen clients.

    Saves the models of both levels and the area under the ROC curve of each
    score over the training clients.
    """
    pre = preprocess_features(spark, data_dir).select("dataset", "client_id", "target", *MODEL_FEATURES)
    train = stored(ensemble.with_folds(_labelled_train(pre)), "folds")
    scores, models = ensemble.ensemble(train, pre.where("dataset = 'test'"), MODEL_FEATURES)
    base = job_dir(spark, data_dir, "ensemble")
    for name, fitted in models.items():
        for number, model in enumerate(fitted, 1):
            path = f"{base}/{name}/{number if number <= ensemble.FOLDS else 'all'}"
            model.save(path) if name == "boosted" else model.write().overwrite().save(path)
    stored_scores = replace_table(scores.select("dataset", "client_id", "fold", "boosted", "forest", "score", "target"),
                                  f"{base}/scores")
    known = stored_scores.where("dataset = 'train'")
    quality = [ev.roc_auc(known, "target", name).select(F.lit(name).alias("model"), "auc") for name in ("boosted", "forest", "score")]
    quality[0].union(quality[1]).union(quality[2]).write.mode("overwrite").parquet(f"{base}/quality")
    return stored_scores.drop("target")


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training clients with as many frauds as others, synthetic ones between similar real ones."""
    train = _labelled_train(preprocess_features(spark, data_dir))
    return replace_table(balance.balanced(train, MODEL_FEATURES), job_dir(spark, data_dir, "balanced_training"))
