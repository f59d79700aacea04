"""Ingest jobs: validate the raw extracts and write clean tables.

Both jobs read the raw tables with their declared schemas (columns bound by
name), keep every usable row, and write unusable rows with a reason to a
quarantine table, so nothing disappears silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.functions.parsing import parse_dmy_date, parse_iso_date, parse_number
from kilowatch.plans.sql_common import INVOICE_ROWS_CTE
from kilowatch.session import job_dir
from kilowatch.sources.tables import (read_clients, read_csv_table, read_csv_text, read_invoices,
                                     replace_table, table_path, unconverted)

CLEAN_CLIENT_COLUMNS = ["dataset", "client_id", "disrict", "client_catg", "region",
                        "creation_date", "target"]
CLEAN_INVOICE_COLUMNS = ["dataset", "client_id", "invoice_date", "tarif_type",
                         "counter_number", "counter_statue", "status", "counter_code",
                         "reading_remarque", "counter_coefficient", "consommation_level_1",
                         "consommation_level_2", "consommation_level_3",
                         "consommation_level_4", "old_index", "new_index", "months_number",
                         "counter_type"]


def clean_clients(clients: DataFrame) -> DataFrame:
    """One row per (dataset, client_id) with the sign-up date parsed."""
    return (clients.dropDuplicates(["dataset", "client_id"])
            .withColumn("creation_date", parse_dmy_date("creation_date"))
            .select(*CLEAN_CLIENT_COLUMNS))


def unreadable_signups(clients: DataFrame) -> DataFrame:
    """Client rows whose sign-up date is present but cannot be read."""
    return (clients.where(F.col("creation_date").isNotNull()
                          & parse_dmy_date("creation_date").isNull())
            .withColumn("reason", F.lit("invalid creation_date")))


def ingest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean client table and the report of unreadable sign-up dates."""
    raw = read_clients(spark, data_dir, checked=True)
    base = job_dir(spark, data_dir, "ingest", "clients")
    unreadable_signups(raw).write.mode("overwrite").parquet(f"{base}/unreadable_signups")
    return replace_table(clean_clients(raw), f"{base}/clean", "dataset").select(*CLEAN_CLIENT_COLUMNS)


INGEST_CLIENTS_SQL = """
WITH c AS (
  SELECT 'train' AS dataset, client_id, disrict, client_catg, region, creation_date, target
  FROM client_train
  UNION ALL
  SELECT 'test', client_id, disrict, client_catg, region, creation_date, NULL FROM client_test)
SELECT DISTINCT ON (dataset, client_id) dataset, client_id, disrict, client_catg, region,
  CASE WHEN regexp_full_match(creation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND split_part(creation_date, '/', 3) <> '0000'
       THEN CAST(try_strptime(creation_date, '%d/%m/%Y') AS DATE) END AS creation_date,
  CAST(target AS DOUBLE) AS target
FROM c"""


def quarantine_reason():
    """Why an invoice row is unusable, or NULL for a usable row."""
    day = parse_iso_date("invoice_date")
    return (F.when(F.col("client_id").isNull(), "missing client_id")
            .when(F.col("invoice_date").isNotNull() & day.isNull(), "invalid invoice_date"))


def convert_invoices(invoices: DataFrame) -> DataFrame:
    """Usable rows with the date as a date and the status as a number."""
    return (invoices.where(quarantine_reason().isNull())
            .withColumns({"invoice_date": parse_iso_date("invoice_date"),
                          "status": parse_number("counter_statue")})
            .select(*CLEAN_INVOICE_COLUMNS))


def quarantined_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("reason", quarantine_reason()) \
        .where(F.col("reason").isNotNull())


def ingest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean invoice table and the quarantine of unusable rows.

    Each dataset is written to its own folder of the table.  A writer that
    divides rows by dataset sorts them first, with all rows of a task in memory.
    """
    raw = read_invoices(spark, data_dir, checked=True)
    base = job_dir(spark, data_dir, "ingest", "invoices")
    quarantined_invoices(raw).write.mode("overwrite").parquet(f"{base}/quarantine")
    for dataset in schemas.DATASETS:
        rows = convert_invoices(read_invoices(spark, data_dir, (dataset,), checked=True))
        replace_table(rows.drop("dataset"), f"{base}/clean/dataset={dataset}")
    return spark.read.schema(convert_invoices(raw).schema).parquet(f"{base}/clean").select(*CLEAN_INVOICE_COLUMNS)


INGEST_INVOICES_SQL = f"""WITH {INVOICE_ROWS_CTE}
SELECT dataset, client_id, invoice_day AS invoice_date, tarif_type, counter_number,
       counter_statue, status, counter_code, reading_remarque, counter_coefficient,
       consommation_level_1, consommation_level_2, consommation_level_3,
       consommation_level_4, old_index, new_index, months_number, counter_type
FROM inv_rows"""


def load_csv_extracts(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the four CSV extracts of ``csv_dir`` into typed tables; returns all invoice rows.

    Each extract is a headed file or folder named after its table, such as
    ``invoice_train.csv``.  The tables are written as Parquet to ``extracts_dir``,
    which every other job takes as its input folder, and the number fields that
    could not be converted to ``unconverted`` beside them.
    """
    out, reports = extracts_dir(spark, csv_dir), []
    for name in (*schemas.CLIENT_TABLE.values(), *schemas.INVOICE_TABLE.values()):
        path, schema = f"{csv_dir.rstrip('/')}/{name}.csv", schemas.RAW_TABLES[name]
        replace_table(read_csv_table(spark, path, schema), table_path(out, name))
        reports.append(unconverted(read_csv_text(spark, path, schema), schema).withColumn("table_name", F.lit(name)))
    replace_table(reduce(DataFrame.unionByName, reports), f"{out}/unconverted")
    return read_invoices(spark, out)


def extracts_dir(spark: SparkSession, csv_dir: str) -> str:
    """Where ``load_csv_extracts`` keeps the typed tables of ``csv_dir``."""
    return job_dir(spark, csv_dir, "extracts")
