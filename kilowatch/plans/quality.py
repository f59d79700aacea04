"""Data-quality jobs over the raw client and invoice extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch import schemas
from kilowatch.operators import quality as q
from kilowatch.operators.linking import linked_clients
from kilowatch.plans.sql_common import INVOICE_ROWS_CTE
from kilowatch.sources.tables import read_clients, read_invoices

_CLIENTS_SQL = """cl AS (
  SELECT 'train' AS dataset, client_id, disrict, client_catg, region, creation_date, target
  FROM client_train
  UNION ALL
  SELECT 'test', client_id, disrict, client_catg, region, creation_date, NULL FROM client_test)"""

_INVOICES_SQL = """inv AS (
  SELECT 'train' AS dataset, * FROM invoice_train
  UNION ALL SELECT 'test' AS dataset, * FROM invoice_test)"""

_NUMBER_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def status_value_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.status_values(read_invoices(spark, data_dir))


STATUS_VALUE_PARSING_SQL = rf"""
WITH {_INVOICES_SQL}
SELECT counter_statue,
       CASE WHEN regexp_full_match(trim(counter_statue), {_NUMBER_RE})
            THEN TRY_CAST(trim(counter_statue) AS DOUBLE) END AS parsed,
       CAST(count(*) AS BIGINT) AS rows
FROM inv GROUP BY counter_statue"""


def invoice_date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.bad_invoice_dates(read_invoices(spark, data_dir))


INVOICE_DATE_VALIDATION_SQL = rf"""
WITH {INVOICE_ROWS_CTE}
SELECT dataset, invoice_date, CASE WHEN invoice_date IS NULL THEN 'missing' ELSE 'invalid' END
       AS problem, CAST(count(*) AS BIGINT) AS rows
FROM inv_parsed WHERE invoice_day IS NULL GROUP BY dataset, invoice_date"""


def creation_date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.bad_creation_dates(read_clients(spark, data_dir))


CREATION_DATE_VALIDATION_SQL = f"""
WITH {_CLIENTS_SQL},
d AS (SELECT DISTINCT ON (dataset, client_id) dataset, client_id, creation_date FROM cl)
SELECT dataset, client_id, creation_date,
       CASE WHEN creation_date IS NULL THEN 'missing' ELSE 'invalid' END AS problem
FROM d
WHERE NOT coalesce(regexp_full_match(creation_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
          AND split_part(creation_date, '/', 3) <> '0000'
          AND try_strptime(creation_date, '%d/%m/%Y') IS NOT NULL, false)"""


def clients_without_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.clients_without_invoices(read_clients(spark, data_dir),
                                      read_invoices(spark, data_dir))


CLIENTS_WITHOUT_INVOICES_SQL = f"""
WITH {_CLIENTS_SQL}, {_INVOICES_SQL}
SELECT DISTINCT dataset, client_id FROM cl
WHERE NOT EXISTS (SELECT 1 FROM inv WHERE inv.dataset = cl.dataset AND inv.client_id = cl.client_id)"""


def orphan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.orphan_invoices(read_clients(spark, data_dir), read_invoices(spark, data_dir))


ORPHAN_INVOICES_SQL = f"""
WITH {_CLIENTS_SQL}, {_INVOICES_SQL}
SELECT dataset, client_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(consommation_level_1 + consommation_level_2 + consommation_level_3
                         + consommation_level_4), 0) AS BIGINT) AS consumption
FROM inv
WHERE client_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM cl WHERE cl.dataset = inv.dataset AND cl.client_id = inv.client_id)
GROUP BY dataset, client_id"""


def duplicate_client_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [f.name for f in schemas.CLIENT_TRAIN.fields]
    return q.duplicate_clients(read_clients(spark, data_dir), cols)


DUPLICATE_CLIENT_ROWS_SQL = f"""
WITH {_CLIENTS_SQL}
SELECT dataset, client_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (client_id, disrict, client_catg, region, creation_date, target))
            AS BIGINT) AS versions
FROM cl GROUP BY dataset, client_id HAVING count(*) > 1"""


def duplicate_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["dataset"] + [f.name for f in schemas.INVOICE.fields]
    return q.duplicate_rows(read_invoices(spark, data_dir), cols)


_INVOICE_COLS = ", ".join(f.name for f in schemas.INVOICE.fields)

DUPLICATE_INVOICE_ROWS_SQL = f"""
WITH {_INVOICES_SQL}
SELECT dataset, {_INVOICE_COLS}, CAST(count(*) AS BIGINT) AS copies
FROM inv GROUP BY ALL HAVING count(*) > 1"""


def shared_meter_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.shared_meters(read_invoices(spark, data_dir))


SHARED_METER_NUMBERS_SQL = f"""
WITH {_INVOICES_SQL}
SELECT counter_number, CAST(count(DISTINCT client_id) AS BIGINT) AS clients,
       CAST(count(*) AS BIGINT) AS rows
FROM inv WHERE client_id IS NOT NULL GROUP BY counter_number
HAVING count(DISTINCT client_id) >= 2"""


def meter_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.meter_anomalies(read_invoices(spark, data_dir))


METER_ANOMALY_COUNTS_SQL = rf"""
WITH {_INVOICES_SQL}
SELECT dataset, client_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(new_index < old_index) AS BIGINT) AS negative_index_rows,
  CAST(count_if(months_number = 0) AS BIGINT) AS zero_month_rows,
  CAST(count_if(consommation_level_1 + consommation_level_2 + consommation_level_3
                + consommation_level_4 = 0) AS BIGINT) AS zero_consumption_rows,
  CAST(count_if(counter_statue IS NOT NULL AND NOT coalesce(
       regexp_full_match(trim(counter_statue), {_NUMBER_RE}), false)) AS BIGINT) AS bad_status_rows
FROM inv WHERE client_id IS NOT NULL GROUP BY dataset, client_id"""


def invoice_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.invoice_coverage(read_clients(spark, data_dir), read_invoices(spark, data_dir))


INVOICE_COVERAGE_SUMMARY_SQL = f"""
WITH {_CLIENTS_SQL}, {_INVOICES_SQL},
ids AS (SELECT DISTINCT dataset, client_id FROM cl),
per_id AS (SELECT dataset, client_id, count(*) AS n FROM inv GROUP BY dataset, client_id),
m AS (SELECT i.dataset, i.client_id, p.n FROM ids i
      LEFT JOIN per_id p ON p.dataset = i.dataset AND p.client_id = i.client_id),
a AS (SELECT dataset, count(*) AS clients, count_if(n IS NULL) AS c0, count_if(n = 1) AS c1,
             count_if(n >= 2) AS c2, max(n) AS top FROM m GROUP BY dataset),
b AS (SELECT p.dataset, sum(p.n) AS rows,
             sum(CASE WHEN i.client_id IS NULL THEN p.n ELSE 0 END) AS orphans
      FROM per_id p LEFT JOIN ids i ON i.dataset = p.dataset AND i.client_id = p.client_id
      GROUP BY p.dataset)
SELECT a.dataset, CAST(clients AS BIGINT) AS clients, CAST(c0 AS BIGINT) AS clients_no_invoice,
       CAST(c1 AS BIGINT) AS clients_one_invoice, CAST(c2 AS BIGINT) AS clients_many_invoices,
       CAST(rows AS BIGINT) AS invoice_rows, CAST(orphans AS BIGINT) AS orphan_rows,
       top / rows AS invoice_share_top_client
FROM a JOIN b ON a.dataset = b.dataset"""


def meter_reading_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolled-back and skipped readings between the consecutive bills of every meter."""
    return q.reading_breaks(read_invoices(spark, data_dir))


METER_READING_BREAKS_SQL = f"""WITH {INVOICE_ROWS_CTE},
d AS (SELECT dataset, client_id, counter_number, invoice_day, min(old_index) AS s, max(new_index) AS e, count(*) AS n
      FROM inv_rows WHERE counter_number <> 0 AND invoice_day IS NOT NULL GROUP BY ALL),
j AS (SELECT *, s - lag(e) OVER (PARTITION BY dataset, client_id, counter_number ORDER BY invoice_day) AS jump FROM d)
SELECT dataset, client_id, counter_number, min(invoice_day) AS first_date, max(invoice_day) AS last_date,
       CAST(sum(n) AS BIGINT) AS invoices, count(*) FILTER (jump < 0) AS rollbacks, count(*) FILTER (jump > 0) AS skips,
       CAST(coalesce(sum(jump) FILTER (jump > 0), 0) AS BIGINT) AS skipped_units
FROM j GROUP BY dataset, client_id, counter_number"""


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients linked through shared meters, to uncover meter swapping around known frauds."""
    frauds = read_clients(spark, data_dir, ["train"]).where("target = 1").select("client_id").distinct()
    return linked_clients(read_invoices(spark, data_dir), frauds)
