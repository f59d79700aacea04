"""Feature jobs: invoice features, client features and the model input table."""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kilowatch.operators import features as feat
from kilowatch.operators import seasons
from kilowatch.plans.sql_common import CLIENT_ROWS_CTE, INVOICE_FEATURES_CTE, INVOICE_ROWS_CTE
from kilowatch.schemas import CLIENT_TABLE, DATASETS, INVOICE_TABLE
from kilowatch.session import job_dir, stored
from kilowatch.sources.tables import read_clients, read_invoices, replace_table, table_path

CLIENT_FEATURE_COLUMNS = ["dataset", "client_id", *feat.CLIENT_CODES,
                          *feat.CLIENT_DATE_FEATURES, "target"]
MODEL_INPUT_COLUMNS = ["dataset", "client_id", "target", *feat.MODEL_FEATURES]


def invoice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 45 invoice features of every (dataset, client_id) with invoices."""
    return feat.invoice_features(read_invoices(spark, data_dir))


INVOICE_FEATURES_SQL = f"WITH {INVOICE_ROWS_CTE}, {INVOICE_FEATURES_CTE}\n" \
    "SELECT * FROM inv_feat"


def client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct client with codes, sign-up features and target."""
    return feat.client_features(read_clients(spark, data_dir)) \
        .select(*CLIENT_FEATURE_COLUMNS)


CLIENT_FEATURES_SQL = f"WITH {CLIENT_ROWS_CTE}\nSELECT * FROM cl_feat"


def build_model_input(spark: SparkSession, data_dir: str, datasets=DATASETS) -> DataFrame:
    """The 51-feature model input of ``datasets`` (lazy, not written); only their tables are read."""
    return feat.model_input(read_clients(spark, data_dir, datasets),
                            read_invoices(spark, data_dir, datasets)).select(*MODEL_INPUT_COLUMNS)


def _definition_digest() -> str:
    """A digest of the code that defines the model input, so that a changed
    feature definition never reuses a table built by earlier code."""
    from kilowatch import schemas
    from kilowatch.functions import measures, parsing
    from kilowatch.operators import ranks
    from kilowatch.sources import tables
    modules = (feat, ranks, parsing, measures, tables, schemas)
    return hashlib.sha1("".join(inspect.getsource(m) for m in modules).encode()).hexdigest()


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the client and invoice files (paths, sizes, modification
    times) and of the code that turns them into the model input.

    The files are listed with Spark's binaryFile source without reading their
    content; one row per file reaches the driver.
    """
    paths = [table_path(data_dir, t) for t in (*CLIENT_TABLE.values(), *INVOICE_TABLE.values())]
    files = (spark.read.format("binaryFile").load(paths)
             .select("path", "modificationTime", "length").orderBy("path").collect())
    text = "\n".join([_definition_digest()]
                     + [f"{r['path']}|{r['modificationTime']}|{r['length']}" for r in files])
    return hashlib.sha1(text.encode()).hexdigest()


def _fingerprint_path(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "model_input_fingerprint")


def model_input_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written model input table, rebuilt only when the input files changed.

    Jobs that pass over the model input several times (summaries, fits) read
    the written table instead of recomputing the invoice features.
    """
    current = input_fingerprint(spark, data_dir)
    try:
        stored = spark.read.text(_fingerprint_path(spark, data_dir)).first()
    except AnalysisException:  # never written
        stored = None
    if stored is not None and stored[0] == current:
        return read_model_input(spark, model_input_path(spark, data_dir))
    return model_input_table(spark, data_dir)


def model_input_path(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "model_input")


def model_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input and write it, replacing an earlier version.

    The table is written as Parquet partitioned by dataset; later jobs read it
    back instead of recomputing the features, which also cuts the lineage.  A
    fingerprint of the input files, taken before the build, is stored beside it.
    """
    fingerprint = input_fingerprint(spark, data_dir)
    path = model_input_path(spark, data_dir)
    build_model_input(spark, data_dir).write.mode("overwrite") \
        .partitionBy("dataset").parquet(path)
    spark.createDataFrame([(fingerprint,)], "value string").coalesce(1) \
        .write.mode("overwrite").text(_fingerprint_path(spark, data_dir))
    return read_model_input(spark, path)


def read_model_input(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*MODEL_INPUT_COLUMNS)


MODEL_INPUT_TABLE_SQL = f"""WITH {CLIENT_ROWS_CTE}, {INVOICE_ROWS_CTE}, {INVOICE_FEATURES_CTE}
SELECT c.dataset, c.client_id, c.target, c.disrict, c.client_catg, c.region,
       c.creation_year, c.creation_month, c.client_age_years,
       i.* EXCLUDE (dataset, client_id)
FROM cl_feat c LEFT JOIN inv_feat i ON i.dataset = c.dataset AND i.client_id = c.client_id"""


def invoice_row_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable invoice rows with total consumption, index difference and both per month."""
    rows = feat.prepared_invoices(read_invoices(spark, data_dir))
    return rows.select("dataset", "client_id",
                       F.col("invoice_day").alias("invoice_date"),
                       "total_consumption", "index_diff",
                       "consumption_per_month", "index_diff_per_month")


INVOICE_ROW_MEASURES_SQL = f"""WITH {INVOICE_ROWS_CTE}
SELECT dataset, client_id, invoice_day AS invoice_date, total_consumption, index_diff,
       consumption_per_month, index_diff_per_month
FROM inv_rows"""


def approx_distinct_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct meters and codes per (dataset, client_id)."""
    return feat.approx_distinct_meters(read_invoices(spark, data_dir))


def monthly_consumption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption per client and calendar month, to spot sudden drops."""
    return feat.monthly_consumption(read_invoices(spark, data_dir))


MONTHLY_CONSUMPTION_PROFILE_SQL = f"""WITH {INVOICE_ROWS_CTE}
SELECT dataset, client_id, CAST(date_trunc('month', invoice_day) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(coalesce(sum(total_consumption), 0) AS BIGINT) AS consumption,
       CAST(sum(months_number) AS BIGINT) AS months_billed,
       CASE WHEN sum(months_number) <> 0
            THEN coalesce(sum(total_consumption), 0) / sum(months_number) END AS consumption_per_month
FROM inv_rows WHERE invoice_day IS NOT NULL
GROUP BY dataset, client_id, date_trunc('month', invoice_day)"""


def consumption_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of steady consumption of every client, seasons removed; the twelve season factors are written."""
    rates = stored(seasons.monthly_rates(read_invoices(spark, data_dir)), "monthly-rates")
    factors = replace_table(seasons.season_factors(rates), job_dir(spark, data_dir, "season_factors"))
    return seasons.consumption_breaks(rates, factors)
