"""Data-quality checks of the raw extracts.

Checks that compare invoices with clients first reduce the invoice side to one
row per referenced id (map-side partial aggregation), so the bulk account's
many rows never travel to a single join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.parsing import is_bad_iso_date, is_bad_number, parse_dmy_date, parse_iso_date, parse_number
from kilowatch.functions.measures import total_consumption
from kilowatch.session import stored

KEYS = ["dataset", "client_id"]


def status_values(invoices: DataFrame) -> DataFrame:
    """Each distinct raw status text with its parsed number and row count."""
    return (invoices.groupBy("counter_statue").agg(F.count(F.lit(1)).alias("rows"))
            .select("counter_statue", parse_number("counter_statue").alias("parsed"), "rows"))


def bad_invoice_dates(invoices: DataFrame) -> DataFrame:
    """Missing or invalid invoice date texts per dataset, with row counts."""
    bad = invoices.where(F.col("invoice_date").isNull() | is_bad_iso_date("invoice_date"))
    return (bad.groupBy("dataset", "invoice_date").agg(F.count(F.lit(1)).alias("rows"))
            .select("dataset", "invoice_date",
                    F.when(F.col("invoice_date").isNull(), "missing")
                    .otherwise("invalid").alias("problem"), "rows"))


def bad_creation_dates(clients: DataFrame) -> DataFrame:
    """Clients whose sign-up date is missing or not a real d/m/yyyy day."""
    distinct = clients.dropDuplicates(KEYS)
    return (distinct.where(parse_dmy_date("creation_date").isNull())
            .select(*KEYS, "creation_date",
                    F.when(F.col("creation_date").isNull(), "missing")
                    .otherwise("invalid").alias("problem")))


def invoiced_ids(invoices: DataFrame) -> DataFrame:
    """Distinct (dataset, client_id) referenced by invoices, with row counts."""
    return invoices.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("invoice_rows"))


def client_ids(clients: DataFrame) -> DataFrame:
    return clients.select(*KEYS).distinct()


def clients_without_invoices(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    return client_ids(clients).join(
        invoices.select(*KEYS).distinct(), KEYS, "left_anti")


def orphan_invoices(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice client references that are null or match no client."""
    levels = total_consumption()
    per_id = invoices.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(levels), F.lit(0).cast("bigint")).alias("consumption"))
    return per_id.join(client_ids(clients), KEYS, "left_anti")


def duplicate_clients(clients: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Client ids delivered more than once, with copies and distinct versions."""
    return (clients.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct(*columns)).alias("versions"))
            .where(F.col("copies") > 1))


def duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Full rows (all ``columns`` equal, nulls equal) occurring more than once.

    A first pass shuffles only a 64-bit hash of each row; rows whose hash
    repeats are the only candidates, and just those are grouped by their full
    values, so hash collisions never merge different rows.  The upper halves of
    the repeated hashes are written first: Spark then knows their size, and
    sends few of them to where the rows are instead of moving all rows.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in columns])
    repeated = (df.groupBy(row_hash.alias("_h")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select(F.shiftright("_h", 32).cast("int").alias("_half")))
    candidates = df.select(*columns, F.shiftright(row_hash, 32).cast("int").alias("_half")) \
        .join(stored(repeated, "repeated-rows"), "_half", "left_semi")
    return (candidates.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def shared_meters(invoices: DataFrame) -> DataFrame:
    """Meter numbers billed under two or more distinct client ids."""
    return (invoices.where(F.col("client_id").isNotNull())
            .groupBy("counter_number")
            .agg(F.count_distinct("client_id").alias("clients"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("clients") >= 2))


def meter_anomalies(invoices: DataFrame) -> DataFrame:
    """Per client: rows, backwards indexes, zero months, zero consumption, bad status."""
    return (invoices.where(F.col("client_id").isNotNull())
            .groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("new_index") < F.col("old_index")).alias("negative_index_rows"),
                 F.count_if(F.col("months_number") == 0).alias("zero_month_rows"),
                 F.count_if(total_consumption() == 0).alias("zero_consumption_rows"),
                 F.count_if(is_bad_number("counter_statue")).alias("bad_status_rows")))


def invoice_coverage(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per dataset: clients by invoice count, orphan rows and top-client share."""
    per_id = invoiced_ids(invoices)
    ids = client_ids(clients).withColumn("_known", F.lit(True))
    matched = ids.join(per_id, KEYS, "left")
    per_client = matched.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(F.col("invoice_rows").isNull()).alias("clients_no_invoice"),
        F.count_if(F.col("invoice_rows") == 1).alias("clients_one_invoice"),
        F.count_if(F.col("invoice_rows") >= 2).alias("clients_many_invoices"),
        F.max("invoice_rows").alias("_top"))
    per_rows = (per_id.join(ids, KEYS, "left").groupBy("dataset")
                .agg(F.sum("invoice_rows").alias("invoice_rows"),
                     F.sum(F.when(F.col("_known").isNull(), F.col("invoice_rows"))
                           .otherwise(0)).alias("orphan_rows")))
    return (per_client.join(per_rows, "dataset", "full")
            .select("dataset",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                      ("clients", "clients_no_invoice", "clients_one_invoice",
                       "clients_many_invoices", "invoice_rows", "orphan_rows")],
                    F.try_divide(F.col("_top").cast("double"),
                                 F.col("invoice_rows")).alias("invoice_share_top_client")))


def reading_breaks(invoices: DataFrame) -> DataFrame:
    """Per meter of a client, how often a billing date starts below or above the reading before it.

    Rows are condensed to one per billing date first, so a window holds the
    dates of one meter however often it was billed.
    """
    meter = ["dataset", "client_id", "counter_number"]
    days = (invoices.withColumn("day", parse_iso_date("invoice_date"))
            .where("client_id is not null and counter_number <> 0 and day is not null")
            .groupBy(*meter, "day").agg(F.min("old_index").alias("start"), F.max("new_index").alias("end"),
                                        F.count(F.lit(1)).alias("n")))
    jump = F.col("start") - F.lag("end").over(Window.partitionBy(*meter).orderBy("day"))
    return (days.withColumn("jump", jump).groupBy(*meter)
            .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("n").alias("invoices"),
                 F.count_if(F.col("jump") < 0).alias("rollbacks"), F.count_if(F.col("jump") > 0).alias("skips"),
                 F.coalesce(F.sum(F.when(F.col("jump") > 0, F.col("jump"))), F.lit(0)).alias("skipped_units")))
