"""Profiling jobs: raw-table shapes and columns, feature summaries, label views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.operators import drift
from kilowatch.operators import features as feat
from kilowatch.operators import profiling as prof
from kilowatch.operators.quantiles import exact_percentiles
from kilowatch.plans.features import build_model_input, model_input_snapshot
from kilowatch.plans.sql_common import model_input_sql
from kilowatch.sources.tables import read_raw

RAW = list(schemas.RAW_TABLES)
CLIENT_AND_INVOICE = ["client_train", "client_test", "invoice_train", "invoice_test"]
NUMERIC_FEATURES = [f for f in feat.MODEL_FEATURES if f != "counter_type_mode"]


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([prof.shape(read_raw(spark, data_dir, t), t) for t in RAW])


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns FROM {t}"
    for t in RAW)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([prof.column_profile(read_raw(spark, data_dir, t), t) for t in RAW])


def _profile_sql(table, schema):
    parts = []
    for f in schema.fields:
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
            f"'{f.dataType.simpleString()}' AS data_type, CAST(count({f.name}) AS BIGINT) AS non_null, "
            f"CAST(count(*) - count({f.name}) AS BIGINT) AS nulls FROM {table}")
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t, s) for t, s in schemas.RAW_TABLES.items())


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the client and invoice tables."""
    longs = []
    for t in CLIENT_AND_INVOICE:
        df = read_raw(spark, data_dir, t)
        longs.append(prof.to_long(df, [], prof.numeric_columns(df))
                     .withColumn("table_name", F.lit(t)))
    return prof.describe(_union(longs), ["table_name", "column_name"])


def _describe_sql(table, column, source, where="TRUE", key_cols="", group=""):
    return (f"SELECT {key_cols}'{column}' AS {source}, CAST(count({column}) AS BIGINT) AS count, "
            f"avg({column}) AS mean, stddev_samp({column}) AS std, "
            f"CAST(min({column}) AS DOUBLE) AS min, "
            f"quantile_cont({column}, 0.25) AS q25, quantile_cont({column}, 0.5) AS q50, "
            f"quantile_cont({column}, 0.75) AS q75, CAST(max({column}) AS DOUBLE) AS max "
            f"FROM {table} WHERE {where} {group}")


DESCRIBE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    _describe_sql(t, f.name, "column_name", key_cols=f"'{t}' AS table_name, ")
    for t in CLIENT_AND_INVOICE for f in schemas.RAW_TABLES[t].fields
    if f.dataType.simpleString() != "string")


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric model feature per dataset."""
    mi = model_input_snapshot(spark, data_dir)
    long = prof.to_long(mi, ["dataset"], NUMERIC_FEATURES, "feature")
    return prof.describe(long, ["dataset", "feature"])


DESCRIBE_FEATURES_SQL = model_input_sql(" UNION ALL ".join(
    _describe_sql("mi", f, "feature", key_cols="dataset, ", group="GROUP BY dataset")
    for f in NUMERIC_FEATURES))


def feature_null_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per dataset and feature of the model input, plus a total row."""
    mi = build_model_input(spark, data_dir)
    per = (mi.groupBy("dataset")
           .agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in feat.MODEL_FEATURES]))
    long = per.unpivot(["dataset"], feat.MODEL_FEATURES, "feature", "nulls")
    total = long.groupBy("dataset").agg(F.sum("nulls").alias("nulls")) \
        .select("dataset", F.lit("*").alias("feature"), F.col("nulls").cast("bigint"))
    return long.unionByName(total)


FEATURE_NULL_TOTAL_SQL = model_input_sql(
    " UNION ALL ".join(
        f"SELECT dataset, '{f}' AS feature, CAST(count_if({f} IS NULL) AS BIGINT) AS nulls "
        f"FROM mi GROUP BY dataset" for f in feat.MODEL_FEATURES)
    + " UNION ALL SELECT dataset, '*', CAST(sum(("
    + " + ".join(f"CASE WHEN {f} IS NULL THEN 1 ELSE 0 END" for f in feat.MODEL_FEATURES)
    + ")) AS BIGINT) FROM mi GROUP BY dataset")

# Categorical code columns profiled by value_frequencies.
CLIENT_CODE_COLUMNS = ["disrict", "client_catg", "region"]
INVOICE_CODE_COLUMNS = ["counter_type", "tarif_type", "counter_code", "reading_remarque",
                        "months_number"]


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    longs = []
    for t in CLIENT_AND_INVOICE:
        cols = CLIENT_CODE_COLUMNS if t.startswith("client") else INVOICE_CODE_COLUMNS
        df = read_raw(spark, data_dir, t).select(*[F.col(c).cast("string") for c in cols])
        longs.append(df.unpivot([], cols, "column_name", "value")
                     .withColumn("table_name", F.lit(t)))
    return prof.value_frequencies(_union(longs), ["table_name", "column_name"]) \
        .select("table_name", "column_name", "value", "rows", "share", "rank")


VALUE_FREQUENCIES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {t}"
    for t in CLIENT_AND_INVOICE
    for c in (CLIENT_CODE_COLUMNS if t.startswith("client") else INVOICE_CODE_COLUMNS)) + """),
c AS (SELECT table_name, column_name, value, count(*) AS rows FROM v WHERE value IS NOT NULL
      GROUP BY ALL)
SELECT table_name, column_name, value, CAST(rows AS BIGINT) AS rows,
       rows / sum(rows) OVER (PARTITION BY table_name, column_name) AS share,
       CAST(row_number() OVER (PARTITION BY table_name, column_name
                               ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM c"""


def _distinct_train_clients(spark, data_dir):
    return read_raw(spark, data_dir, "client_train").dropDuplicates(["client_id"])


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    clients = _distinct_train_clients(spark, data_dir).where(F.col("target").isNotNull())
    per = clients.groupBy("target").agg(F.count(F.lit(1)).alias("clients"))
    total = clients.select(F.count(F.lit(1))).scalar()
    rate = clients.select(F.avg("target")).scalar()
    return per.select("target", "clients", (F.col("clients") / total).alias("share"),
                      rate.alias("fraud_rate"))


LABEL_BALANCE_SQL = """
WITH c AS (SELECT DISTINCT ON (client_id) client_id, target FROM client_train),
l AS (SELECT * FROM c WHERE target IS NOT NULL)
SELECT target, CAST(count(*) AS BIGINT) AS clients, count(*) / (SELECT count(*) FROM l) AS share,
       (SELECT avg(target) FROM l) AS fraud_rate
FROM l GROUP BY target"""


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    clients = _distinct_train_clients(spark, data_dir)
    long = clients.unpivot(["client_id", "target"], CLIENT_CODE_COLUMNS, "attribute", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("attribute", "value")
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.count_if(F.col("target") == 1).alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("clients")))


FRAUD_RATE_BY_SEGMENT_SQL = "WITH c AS (SELECT DISTINCT ON (client_id) * FROM client_train) " + \
    " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, {a} AS value, CAST(count(*) AS BIGINT) AS clients, "
        f"CAST(count_if(target = 1) AS BIGINT) AS frauds, count_if(target = 1) / count(*) AS fraud_rate "
        f"FROM c WHERE {a} IS NOT NULL GROUP BY {a}" for a in CLIENT_CODE_COLUMNS)


def _train_model_input(spark, data_dir):
    return build_model_input(spark, data_dir, ["train"])


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    mi = _train_model_input(spark, data_dir).where(F.col("target").isNotNull())
    long = prof.to_long(mi, ["target"], NUMERIC_FEATURES, "feature")
    return (long.groupBy("feature", "target")
            .agg(F.count("value").alias("clients"), F.avg("value").alias("mean")))


FEATURE_MEANS_BY_LABEL_SQL = model_input_sql(" UNION ALL ".join(
    f"SELECT '{f}' AS feature, target, CAST(count({f}) AS BIGINT) AS clients, "
    f"avg({f}) AS mean FROM mi WHERE dataset = 'train' AND target IS NOT NULL GROUP BY target"
    for f in NUMERIC_FEATURES))

# Distinct meter counts at or above this value share one group.
METER_COUNT_CAP = 5


def fraud_rate_by_meter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    mi = _train_model_input(spark, data_dir)
    # least() would skip a NULL count, so clients without invoices stay NULL here.
    nunique = F.col("counter_number_nunique")
    meters = F.when(nunique.isNotNull(), F.least(nunique, F.lit(METER_COUNT_CAP))).cast("bigint")
    return (mi.groupBy(meters.alias("meters"))
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.count_if(F.col("target") == 1).alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("clients")))


FRAUD_RATE_BY_METER_CHANGES_SQL = model_input_sql("""
SELECT CAST(CASE WHEN counter_number_nunique IS NOT NULL THEN least(counter_number_nunique, 5) END
            AS BIGINT) AS meters, CAST(count(*) AS BIGINT) AS clients,
       CAST(count_if(target = 1) AS BIGINT) AS frauds, count_if(target = 1) / count(*) AS fraud_rate
FROM mi WHERE dataset = 'train'
GROUP BY CASE WHEN counter_number_nunique IS NOT NULL THEN least(counter_number_nunique, 5) END""")

LEADERBOARD_SIZE = 20
_LEADERBOARD_COLUMNS = ["client_id", "region", "target", "counter_number_nunique",
                        "counter_code_nunique", "invoice_count", "consumption_volatility",
                        "zero_consumption_ratio"]


def meter_change_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training clients billed on the most distinct meters, most erratic first."""
    order = [F.col("counter_number_nunique").desc_nulls_last(),
             F.col("consumption_volatility").desc_nulls_last(),
             F.col("client_id").asc_nulls_last()]
    top = _train_model_input(spark, data_dir).orderBy(*order).limit(LEADERBOARD_SIZE)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *_LEADERBOARD_COLUMNS)


METER_CHANGE_LEADERBOARD_SQL = model_input_sql("""
SELECT CAST(row_number() OVER (ORDER BY counter_number_nunique DESC NULLS LAST,
         consumption_volatility DESC NULLS LAST, client_id ASC NULLS LAST) AS INTEGER) AS rank,
       client_id, region, target, counter_number_nunique, counter_code_nunique, invoice_count,
       consumption_volatility, zero_consumption_ratio
FROM mi WHERE dataset = 'train'
ORDER BY counter_number_nunique DESC NULLS LAST, consumption_volatility DESC NULLS LAST,
         client_id ASC NULLS LAST LIMIT 20""")


def fraud_rate_by_meter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of training clients by their dominant meter type.

    The meter type is each client's most frequent counter type (exact text,
    'UNKNOWN' when none is recorded, NULL for clients without invoices).
    """
    mi = _train_model_input(spark, data_dir)
    return (mi.groupBy(F.col("counter_type_mode").alias("meter_type"))
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.count_if(F.col("target") == 1).alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("clients")))


FRAUD_RATE_BY_METER_TYPE_SQL = model_input_sql("""
SELECT counter_type_mode AS meter_type, CAST(count(*) AS BIGINT) AS clients,
       CAST(count_if(target = 1) AS BIGINT) AS frauds, count_if(target = 1) / count(*) AS fraud_rate
FROM mi WHERE dataset = 'train' GROUP BY counter_type_mode""")


def suspect_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric model feature for suspect and other scored test clients.

    Test clients are joined by exact id to their score; a client is a suspect
    when its score exceeds 0.5.  Unscored clients are left out.  The profile
    shows inspectors which behaviours set the suspects apart.
    """
    mi = build_model_input(spark, data_dir, ["test"])
    scores = read_raw(spark, data_dir, "client_scores").where(F.col("score").isNotNull()) \
        .select("client_id", (F.col("score") > 0.5).alias("suspect"))
    long = prof.to_long(mi.join(scores, "client_id"), ["suspect"], NUMERIC_FEATURES, "feature")
    return (long.groupBy("feature", "suspect")
            .agg(F.count(F.lit(1)).alias("clients"), F.count("value").alias("non_null"),
                 F.avg("value").alias("mean")))


_SCORED_TEST_CTE = """, j AS (
SELECT mi.*, s.score > 0.5 AS suspect FROM mi JOIN client_scores s ON s.client_id = mi.client_id
WHERE mi.dataset = 'test' AND s.score IS NOT NULL)
"""

SUSPECT_FEATURE_PROFILE_SQL = model_input_sql(_SCORED_TEST_CTE + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, suspect, CAST(count(*) AS BIGINT) AS clients, "
    f"CAST(count({f}) AS BIGINT) AS non_null, avg({f}) AS mean FROM j GROUP BY suspect"
    for f in NUMERIC_FEATURES))


def fraud_rate_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of training clients by their dominant tariff code.

    A client's tariff is the most frequent tarif_type of its invoice rows
    (ties to the smaller code); clients without invoices form the NULL group.
    Repeated client rows count once.
    """
    clients = _distinct_train_clients(spark, data_dir).select("client_id", "target")
    tariffs = feat.dominant_value(read_raw(spark, data_dir, "invoice_train"), "tarif_type",
                                  ["client_id"], "tariff")
    return (clients.join(tariffs, "client_id", "left")
            .groupBy("tariff")
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.count_if(F.col("target") == 1).alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("clients")))


FRAUD_RATE_BY_TARIFF_SQL = """
WITH c AS (SELECT DISTINCT ON (client_id) client_id, target FROM client_train),
n AS (SELECT client_id, tarif_type, count(*) AS k FROM invoice_train
      WHERE client_id IS NOT NULL AND tarif_type IS NOT NULL GROUP BY client_id, tarif_type),
t AS (SELECT client_id, tarif_type AS tariff FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY k DESC, tarif_type) AS r FROM n)
      WHERE r = 1)
SELECT t.tariff, CAST(count(*) AS BIGINT) AS clients, CAST(count_if(c.target = 1) AS BIGINT) AS frauds,
       count_if(c.target = 1) / count(*) AS fraud_rate
FROM c LEFT JOIN t ON t.client_id = c.client_id GROUP BY t.tariff"""


def neighbourhood_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's mean monthly consumption beside the median of its region and district."""
    usage = "consumption_per_month_mean"
    part = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    clients = (model_input_snapshot(spark, data_dir).select("dataset", "client_id", "region", "disrict", usage)
               .withColumn("area", F.concat(part("region"), F.lit("/"), part("disrict"))))
    areas = exact_percentiles(clients, ["area"], usage, [0.5])
    return (clients.join(areas, "area")
            .select("dataset", "client_id", "region", "disrict", usage, F.col("count").alias("neighbours"),
                    F.col("p0").alias("neighbourhood_median"), F.try_divide(usage, "p0").alias("ratio")))


NEIGHBOURHOOD_COMPARISON_SQL = model_input_sql(""", a AS (
SELECT region, disrict, count(consumption_per_month_mean) AS neighbours,
       quantile_cont(consumption_per_month_mean, 0.5) AS neighbourhood_median FROM mi GROUP BY region, disrict)
SELECT dataset, client_id, mi.region, mi.disrict, consumption_per_month_mean, neighbours, neighbourhood_median,
       consumption_per_month_mean / nullif(neighbourhood_median, 0) AS ratio
FROM mi JOIN a ON a.region IS NOT DISTINCT FROM mi.region AND a.disrict IS NOT DISTINCT FROM mi.disrict""")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model features of the clients to score differ from those of the training clients."""
    return drift.feature_drift(model_input_snapshot(spark, data_dir), feat.MODEL_FEATURES)


_DRIFT_VALUES = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, dataset, " + (f"NULL AS x, {f} AS t" if f == "counter_type_mode" else
                                              f"round(CAST({f} AS DOUBLE), 6) AS x, NULL AS t") + " FROM mi"
    for f in feat.MODEL_FEATURES)
FEATURE_DRIFT_SQL = model_input_sql(f""", v AS ({_DRIFT_VALUES}),
n AS (SELECT feature, x, t, count_if(dataset = 'train') AS a, count_if(dataset = 'test') AS b FROM v GROUP BY ALL),
s AS (SELECT feature, sum(a) OVER w / sum(a) OVER f AS a, sum(b) OVER w / sum(b) OVER f AS b FROM n
      WHERE x IS NOT NULL OR t IS NOT NULL
      WINDOW w AS (PARTITION BY feature ORDER BY x, t), f AS (PARTITION BY feature)),
nulls AS (SELECT feature, sum(a) FILTER (x IS NULL AND t IS NULL) / sum(a) AS a,
                 sum(b) FILTER (x IS NULL AND t IS NULL) / sum(b) AS b FROM n GROUP BY feature)
SELECT feature, coalesce(nulls.a, 0) AS train_null_share, coalesce(nulls.b, 0) AS test_null_share,
       max(abs(s.a - s.b)) AS distance
FROM nulls JOIN s USING (feature) GROUP BY ALL""")
