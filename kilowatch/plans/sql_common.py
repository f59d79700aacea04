"""SQL building blocks of the specifications that the tests run on DuckDB.

The queries read views named like the input tables (client_train, ...).
"""

# Invoice rows of both datasets with parsed date and status and row measures,
# restricted to usable rows (a client reference and a missing-or-valid date).
INVOICE_ROWS_CTE = r"""
inv_all AS (
  SELECT 'train' AS dataset, * FROM invoice_train
  UNION ALL
  SELECT 'test' AS dataset, * FROM invoice_test
),
inv_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND substr(trim(invoice_date), 1, 4) <> '0000'
         THEN CAST(try_strptime(trim(invoice_date), '%Y-%m-%d') AS DATE) END AS invoice_day,
    CASE WHEN regexp_full_match(trim(counter_statue),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(counter_statue) AS DOUBLE) END AS status
  FROM inv_all
),
inv_rows AS (
  SELECT *,
    consommation_level_1 + consommation_level_2 + consommation_level_3
      + consommation_level_4 AS total_consumption,
    new_index - old_index AS index_diff,
    (consommation_level_1 + consommation_level_2 + consommation_level_3
      + consommation_level_4) / (months_number + 1e-2) AS consumption_per_month,
    (new_index - old_index) / (months_number + 1e-2) AS index_diff_per_month
  FROM inv_parsed
  WHERE client_id IS NOT NULL AND (invoice_date IS NULL OR invoice_day IS NOT NULL)
)"""

# One row per (dataset, client_id) with the 45 invoice features.
INVOICE_FEATURES_CTE = r"""
inv_q AS (
  SELECT dataset, client_id, quantile_cont(total_consumption, 0.1) AS q10
  FROM inv_rows GROUP BY dataset, client_id
),
inv_mode AS (
  SELECT dataset, client_id, counter_type FROM (
    SELECT dataset, client_id, counter_type,
           row_number() OVER (PARTITION BY dataset, client_id
                              ORDER BY count(*) DESC, counter_type) AS rn
    FROM inv_rows WHERE counter_type IS NOT NULL
    GROUP BY dataset, client_id, counter_type) WHERE rn = 1
),
inv_feat AS (
  SELECT r.dataset, r.client_id,
    avg(total_consumption) AS total_consumption_mean,
    stddev_samp(total_consumption) AS total_consumption_std,
    min(total_consumption) AS total_consumption_min,
    max(total_consumption) AS total_consumption_max,
    CAST(coalesce(sum(total_consumption), 0) AS BIGINT) AS total_consumption_sum,
    avg(consumption_per_month) AS consumption_per_month_mean,
    stddev_samp(consumption_per_month) AS consumption_per_month_std,
    min(consumption_per_month) AS consumption_per_month_min,
    max(consumption_per_month) AS consumption_per_month_max,
    avg(index_diff) AS index_diff_mean,
    stddev_samp(index_diff) AS index_diff_std,
    min(index_diff) AS index_diff_min,
    max(index_diff) AS index_diff_max,
    avg(index_diff_per_month) AS index_diff_per_month_mean,
    stddev_samp(index_diff_per_month) AS index_diff_per_month_std,
    avg(consommation_level_1) AS consommation_level_1_mean,
    CAST(coalesce(sum(consommation_level_1), 0) AS BIGINT) AS consommation_level_1_sum,
    avg(consommation_level_2) AS consommation_level_2_mean,
    CAST(coalesce(sum(consommation_level_2), 0) AS BIGINT) AS consommation_level_2_sum,
    avg(consommation_level_3) AS consommation_level_3_mean,
    CAST(coalesce(sum(consommation_level_3), 0) AS BIGINT) AS consommation_level_3_sum,
    avg(consommation_level_4) AS consommation_level_4_mean,
    CAST(coalesce(sum(consommation_level_4), 0) AS BIGINT) AS consommation_level_4_sum,
    avg(status) AS counter_statue_mean,
    stddev_samp(status) AS counter_statue_std,
    CAST(count(DISTINCT status) AS BIGINT) AS counter_statue_nunique,
    avg(counter_coefficient) AS counter_coefficient_mean,
    stddev_samp(counter_coefficient) AS counter_coefficient_std,
    max(counter_coefficient) AS counter_coefficient_max,
    avg(reading_remarque) AS reading_remarque_mean,
    stddev_samp(reading_remarque) AS reading_remarque_std,
    max(reading_remarque) AS reading_remarque_max,
    CAST(count(DISTINCT counter_code) AS BIGINT) AS counter_code_nunique,
    CAST(count(DISTINCT counter_number) AS BIGINT) AS counter_number_nunique,
    avg(months_number) AS months_number_mean,
    CAST(coalesce(sum(months_number), 0) AS BIGINT) AS months_number_sum,
    max(months_number) AS months_number_max,
    CAST(count(invoice_day) AS BIGINT) AS invoice_date_count,
    CAST(count(invoice_day) AS BIGINT) AS invoice_count,
    CAST(max(invoice_day) - min(invoice_day) AS INTEGER) AS client_duration_days,
    (max(invoice_day) - min(invoice_day)) / (count(invoice_day) + 1e-2) AS avg_invoice_frequency,
    count_if(total_consumption = 0) / count(*) AS zero_consumption_ratio,
    count_if(total_consumption < q.q10) / count(*) AS low_consumption_ratio,
    stddev_samp(total_consumption) / (avg(total_consumption) + 1e-2) AS consumption_volatility,
    coalesce(any_value(m.counter_type), 'UNKNOWN') AS counter_type_mode
  FROM inv_rows r
  JOIN inv_q q ON q.dataset = r.dataset AND q.client_id = r.client_id
  LEFT JOIN inv_mode m ON m.dataset = r.dataset AND m.client_id = r.client_id
  GROUP BY r.dataset, r.client_id
)"""

# Distinct clients of both datasets with parsed sign-up date.
CLIENT_ROWS_CTE = r"""
cl_all AS (
  SELECT 'train' AS dataset, client_id, disrict, client_catg, region, creation_date, target
  FROM client_train
  UNION ALL
  SELECT 'test' AS dataset, client_id, disrict, client_catg, region, creation_date,
         CAST(NULL AS DOUBLE) AS target
  FROM client_test
),
cl_rows AS (
  SELECT DISTINCT ON (dataset, client_id) dataset, client_id, disrict, client_catg,
    region, creation_date, target,
    CASE WHEN regexp_full_match(creation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              AND split_part(creation_date, '/', 3) <> '0000'
         THEN CAST(try_strptime(creation_date, '%d/%m/%Y') AS DATE) END AS signup
  FROM cl_all
),
cl_feat AS (
  SELECT dataset, client_id, disrict, client_catg, region,
    CAST(year(signup) AS INTEGER) AS creation_year,
    CAST(month(signup) AS INTEGER) AS creation_month,
    (DATE '2026-01-20' - signup) / 365.25 AS client_age_years,
    target
  FROM cl_rows
)"""


def model_input_sql(body: str) -> str:
    """``body`` run after a CTE ``mi`` holding the model input of both datasets."""
    return f"""WITH {CLIENT_ROWS_CTE}, {INVOICE_ROWS_CTE}, {INVOICE_FEATURES_CTE},
mi AS (SELECT c.dataset, c.client_id, c.target, c.disrict, c.client_catg, c.region,
       c.creation_year, c.creation_month, c.client_age_years,
       i.* EXCLUDE (dataset, client_id)
FROM cl_feat c LEFT JOIN inv_feat i ON i.dataset = c.dataset AND i.client_id = c.client_id)
{body}"""
