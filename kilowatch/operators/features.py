"""Per-client features: invoice behaviour, sign-up dates and the model input.

``invoice_features`` condenses a client's invoices into 45 columns in two
passes over the invoice rows.  Means, deviations, extremes and sums merge
map-side in one hash aggregate.  The three distinct counts, the meter-type
mode and the low-consumption share come from one table of row counts per
(client, kind, value), shuffled by client and value and reused by both of its
consumers; the percentile threshold is located through value buckets
(``ranks.count_below_quantile_from_counts``).  No step gathers a client's raw
rows into one task, so a bulk account with a large share of all invoices is
spread over the cluster like any other data.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.measures import MONTHS_OFFSET, index_diff, per_month, total_consumption
from kilowatch.functions.parsing import parse_dmy_date, parse_iso_date, parse_number
from kilowatch.operators.ranks import count_below_quantile_from_counts

KEYS = ("dataset", "client_id")

# Statistics per invoice column, in model-feature order.
INVOICE_STATS = [
    ("total_consumption", ["mean", "std", "min", "max", "sum"]),
    ("consumption_per_month", ["mean", "std", "min", "max"]),
    ("index_diff", ["mean", "std", "min", "max"]),
    ("index_diff_per_month", ["mean", "std"]),
    ("consommation_level_1", ["mean", "sum"]),
    ("consommation_level_2", ["mean", "sum"]),
    ("consommation_level_3", ["mean", "sum"]),
    ("consommation_level_4", ["mean", "sum"]),
    ("counter_statue", ["mean", "std", "nunique"]),
    ("counter_coefficient", ["mean", "std", "max"]),
    ("reading_remarque", ["mean", "std", "max"]),
    ("counter_code", ["nunique"]),
    ("counter_number", ["nunique"]),
    ("months_number", ["mean", "sum", "max"]),
]

DERIVED_FEATURES = [
    "invoice_date_count", "invoice_count", "client_duration_days",
    "avg_invoice_frequency", "zero_consumption_ratio", "low_consumption_ratio",
    "consumption_volatility", "counter_type_mode",
]

INVOICE_FEATURES = [f"{c}_{s}" for c, stats in INVOICE_STATS for s in stats] \
    + DERIVED_FEATURES

CLIENT_CODES = ["disrict", "client_catg", "region"]
CLIENT_DATE_FEATURES = ["creation_year", "creation_month", "client_age_years"]

# The 51 model inputs in order: client codes, sign-up features, invoice features.
MODEL_FEATURES = CLIENT_CODES + CLIENT_DATE_FEATURES + INVOICE_FEATURES

# Reference date for client ages, fixed so that results do not drift daily.
DEFAULT_AS_OF = _dt.date(2026, 1, 20)

# Quantile under which an invoice counts as low consumption for its client.
LOW_CONSUMPTION_QUANTILE = 0.1

DAYS_PER_YEAR = 365.25


def with_invoice_day(invoices: DataFrame) -> DataFrame:
    """Usable rows (a client reference and a missing-or-valid invoice date)
    with the parsed date as ``invoice_day``; the date is parsed once."""
    parsed = invoices.where(F.col("client_id").isNotNull()) \
        .select("*", parse_iso_date("invoice_date").alias("invoice_day"))
    return parsed.where(F.col("invoice_date").isNull() | F.col("invoice_day").isNotNull())


def prepared_invoices(invoices: DataFrame) -> DataFrame:
    """Usable rows with parsed date and status and the four row measures."""
    total, diff = total_consumption(), index_diff()
    parsed = invoices.where(F.col("client_id").isNotNull()).select(
        "*",
        parse_iso_date("invoice_date").alias("invoice_day"),
        parse_number("counter_statue").alias("status"),
        total.alias("total_consumption"),
        diff.alias("index_diff"),
        per_month(total).alias("consumption_per_month"),
        per_month(diff).alias("index_diff_per_month"))
    return parsed.where(F.col("invoice_date").isNull() | F.col("invoice_day").isNotNull())


def _stat(column: str, stat: str):
    source = "status" if column == "counter_statue" else column
    c = F.col(source)
    name = f"{column}_{stat}"
    if stat == "mean":
        return F.avg(c).alias(name)
    if stat == "std":
        return F.stddev_samp(c).alias(name)
    if stat == "min":
        return F.min(c).alias(name)
    if stat == "max":
        return F.max(c).alias(name)
    if stat == "sum":
        return F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(name)
    raise ValueError(stat)


# Value kinds of the per-client value counts: the three distinct-counted
# columns, the meter type (for its mode) and the total consumption (for ranks).
_STATUS, _CODE, _NUMBER, _TYPE, _TOTAL = range(5)
DISTINCT_KINDS = {"counter_statue": _STATUS, "counter_code": _CODE,
                  "counter_number": _NUMBER}


def _kind(kind: int, long_value=None, double_value=None, text=None):
    lit_null = lambda t: F.lit(None).cast(t)
    return F.struct(F.lit(kind).alias("kind"),
                    (long_value if long_value is not None else lit_null("bigint")).alias("lv"),
                    (double_value if double_value is not None else lit_null("double")).alias("dv"),
                    (text if text is not None else lit_null("string")).alias("sv"))


def value_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per (client, kind, value) for the holistic features.

    One narrow pass over the prepared rows; map-side aggregation shrinks it to
    distinct values, and the shuffle is keyed by client *and* value, so a bulk
    account's rows spread over many tasks.
    """
    kinds = F.array(
        _kind(_STATUS, double_value=F.col("status")),
        _kind(_CODE, long_value=F.col("counter_code").cast("bigint")),
        _kind(_NUMBER, long_value=F.col("counter_number")),
        _kind(_TYPE, text=F.col("counter_type")),
        _kind(_TOTAL, long_value=F.col("total_consumption")))
    return (rows.select(*keys, F.inline(kinds))
            .where(F.col("lv").isNotNull() | F.col("dv").isNotNull() | F.col("sv").isNotNull())
            .groupBy(*keys, "kind", "lv", "dv", "sv")
            .agg(F.count(F.lit(1)).alias("cnt")))


def invoice_features(invoices: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """45 behavioural features per client from raw invoice rows.

    ``invoices`` has the declared invoice columns plus any ``keys`` other than
    client_id.  Rows without a client or with an unreadable date are ignored.
    Two passes over the rows: a hash aggregate of the numeric statistics, and
    the per-(client, value) counts that the distinct counts, the meter-type
    mode and the low-consumption share are derived from.
    """
    keys = list(keys)
    rows = prepared_invoices(invoices)
    stats = [_stat(c, s) for c, ss in INVOICE_STATS for s in ss if s != "nunique"]
    base = rows.groupBy(*keys).agg(
        *stats,
        F.count("invoice_day").alias("invoice_date_count"),
        F.datediff(F.max("invoice_day"), F.min("invoice_day")).alias("client_duration_days"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("total_consumption") == 0).alias("_zero_rows"),
    )
    return features_from_statistics(base, value_counts(rows, keys), keys)


def features_from_statistics(base: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The 45 features from one row of plain statistics per client and the ``value_counts``."""
    # The consumers below select kinds inside their expressions rather than
    # with filters: a filter on a grouping column would be pushed beneath the
    # shared aggregation and stop its shuffle output from being reused.
    kind = F.col("kind")
    holistic = counts.groupBy(*keys).agg(
        *[F.count_if(kind == k).alias(f"{c}_nunique") for c, k in DISTINCT_KINDS.items()],
        # Most frequent meter type; ties go to the smallest text.
        F.min_by("sv", F.when(kind == _TYPE, F.struct(-F.col("cnt"), F.col("sv"))))
        .alias("_mode"))
    # Only counted rows (cnt > 0, always true) carry a total; referring to the
    # count keeps this selection above the shared aggregation as well.
    totals = counts.withColumn(
        "_total", F.when((kind == _TOTAL) & (F.col("cnt") > 0), F.col("lv")))
    low = count_below_quantile_from_counts(totals, keys, "_total", "cnt",
                                           LOW_CONSUMPTION_QUANTILE)
    offset = F.lit(MONTHS_OFFSET)
    zero = F.lit(0).cast("bigint")
    out = (base.join(holistic, keys, "left")
           .join(low.select(*keys, "below"), keys, "left")
           .withColumns({
               **{f"{c}_nunique": F.coalesce(F.col(f"{c}_nunique"), zero)
                  for c in DISTINCT_KINDS},
               "invoice_count": F.col("invoice_date_count"),
               "avg_invoice_frequency": F.try_divide(
                   F.col("client_duration_days"), F.col("invoice_date_count") + offset),
               "zero_consumption_ratio": F.col("_zero_rows") / F.col("_rows"),
               "low_consumption_ratio":
                   F.coalesce(F.col("below"), F.lit(0)) / F.col("_rows"),
               "consumption_volatility": F.try_divide(
                   F.col("total_consumption_std"),
                   F.col("total_consumption_mean") + offset),
               "counter_type_mode": F.coalesce(F.col("_mode"), F.lit("UNKNOWN")),
           }))
    return out.select(*keys, *INVOICE_FEATURES)


def client_features(clients: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per client: codes, target and sign-up year, month and age.

    Repeated deliveries of a client collapse to one row.  An unreadable or
    missing sign-up date leaves the three date features NULL.
    """
    keys = list(keys)
    distinct = clients.dropDuplicates(keys)
    signup = parse_dmy_date("creation_date")
    return distinct.select(
        *keys, "target", *CLIENT_CODES,
        F.year(signup).alias("creation_year"),
        F.month(signup).alias("creation_month"),
        (F.datediff(F.lit(as_of), signup) / F.lit(DAYS_PER_YEAR)).alias("client_age_years"),
    )


def model_input(clients: DataFrame, invoices: DataFrame,
                as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every client with its 51 features and label (NULL for test clients).

    A left join on (dataset, client_id): clients without invoices keep NULL
    invoice features, and invoices of unknown clients drop out.  Both sides
    hold one row per key, so the join has no hot keys.
    """
    cf = client_features(clients, as_of)
    inv = invoice_features(invoices)
    return (cf.join(inv, list(KEYS), "left")
            .select(*KEYS, "target", *MODEL_FEATURES))


# Base-2 logarithm of the largest size of a distinct-count sketch; counts far
# below that size are nearly exact.
APPROX_DISTINCT_SIZE = 14


def approx_distinct_meters(invoices: DataFrame, size: int = APPROX_DISTINCT_SIZE,
                           keys: Sequence[str] = KEYS) -> DataFrame:
    """Estimated distinct meters and meter codes per client.

    A client's sketch grows with its distinct values up to a fixed size and
    merges map-side, so that small accounts shuffle little and a bulk account
    stays bounded.
    """
    return (invoices.where(F.col("client_id").isNotNull())
            .groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("counter_number", size)).alias("meters"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("counter_code", size)).alias("codes")))


def dominant_value(invoices: DataFrame, column: str, keys: Sequence[str] = KEYS,
                   name: str | None = None) -> DataFrame:
    """Each client's most frequent non-null ``column`` value (ties to the smallest).

    Rows are counted per (client, value) first, so a bulk account's rows are
    spread by value before the per-client choice.
    """
    keys = list(keys)
    counts = (invoices.where(F.col("client_id").isNotNull() & F.col(column).isNotNull())
              .groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n")))
    return counts.groupBy(*keys).agg(
        F.min_by(column, F.struct(-F.col("_n"), F.col(column))).alias(name or column))


def monthly_consumption(invoices: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per client and calendar month of the invoice date: invoices, consumption,
    months billed and consumption per billed month.

    Only usable rows with a valid date count.  Grouping by month splits a
    bulk account's rows over many groups, and all sums merge map-side.
    """
    keys = list(keys)
    rows = prepared_invoices(invoices).where(F.col("invoice_day").isNotNull())
    out = rows.groupBy(*keys, F.trunc("invoice_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("total_consumption"), F.lit(0).cast("bigint")).alias("consumption"),
        F.sum("months_number").alias("months_billed"))
    return out.withColumn("consumption_per_month",
                          F.when(F.col("months_billed") != 0,
                                 F.col("consumption") / F.col("months_billed")))
