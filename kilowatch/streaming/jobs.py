"""Streaming and incremental versions of the ingest, feature and triage jobs.

Sources are the raw tables read as file streams; every query keeps its
progress in a checkpoint below the job folder, so a stopped run resumes where
it left off, and writes through exactly-once sinks (Spark's file sink, or a
foreachBatch merge that is idempotent per batch id).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kilowatch import schemas
from kilowatch.operators import features as feat
from kilowatch.operators import triage as tr
from kilowatch.operators.feature_state import InvoiceState, MeterSignalState
from kilowatch.plans.ingest import CLEAN_INVOICE_COLUMNS, convert_invoices, quarantined_invoices
from kilowatch.plans.sql_common import INVOICE_ROWS_CTE
from kilowatch.session import job_dir
from kilowatch.sources.tables import conform, read_scores, table_path
from kilowatch.streaming.store import FeatureStore

# Rows per batch when a stored table is replayed as consecutive batches.
REFRESH_BATCH_ROWS = 250_000

# Batches that are condensed together when many are new.
BATCHES_TOGETHER = 256

# Input of one micro-batch, whole files in all: each costs some seconds however little it holds.
TRIGGER_BYTES = 1 << 28


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_bytes_per_trigger: int = TRIGGER_BYTES) -> DataFrame:
    """A raw table of ``data_dir`` as a file stream with its declared schema.

    A table stored as a folder (``<name>.parquet/part-*``) is streamed from
    that folder, so new part files are picked up as they land; a table stored
    as one file is streamed from its parent folder, restricted to that file.
    """
    path = table_path(data_dir, name)
    reader = (spark.readStream.schema(schemas.RAW_TABLES[name])
              .option("maxBytesPerTrigger", max_bytes_per_trigger))
    files = spark.read.schema(schemas.RAW_TABLES[name]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def stream_invoices(spark: SparkSession, data_dir: str, datasets=schemas.DATASETS) -> DataFrame:
    parts = [stream_table(spark, data_dir, schemas.INVOICE_TABLE[ds])
             .select(F.lit(ds).alias("dataset"), "*") for ds in datasets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run_until_done(writer, path: str | None = None) -> None:
    query = writer.trigger(availableNow=True).start(path) if path else \
        writer.trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_stream(source: DataFrame, root: str) -> None:
    """Append clean rows and quarantined rows of a stream to two file sinks."""
    clean = convert_invoices(source)
    quarantine = quarantined_invoices(source)
    _run_until_done(clean.writeStream.format("parquet")
                    .option("checkpointLocation", f"{root}/checkpoints/clean"),
                    f"{root}/clean")
    _run_until_done(quarantine.writeStream.format("parquet")
                    .option("checkpointLocation", f"{root}/checkpoints/quarantine"),
                    f"{root}/quarantine")


def stream_ingest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and convert invoice rows as they stream in (exactly-once sinks)."""
    root = job_dir(spark, data_dir, "streams", "ingest_invoices")
    ingest_stream(stream_invoices(spark, data_dir), root)
    return spark.read.parquet(f"{root}/clean").select(*CLEAN_INVOICE_COLUMNS)


def feature_store(spark: SparkSession, root: str) -> FeatureStore:
    return FeatureStore(spark, root, InvoiceState())


def signal_store(spark: SparkSession, root: str) -> FeatureStore:
    return FeatureStore(spark, root, MeterSignalState())


def apply_stream(source: DataFrame, store: FeatureStore, checkpoint: str) -> None:
    """Merge every micro-batch of ``source`` into ``store``."""
    _run_until_done(source.writeStream.foreachBatch(store.apply)
                    .option("checkpointLocation", checkpoint))


def stream_invoice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 45 invoice features kept current as invoice rows stream in."""
    root = job_dir(spark, data_dir, "streams", "invoice_feature_state")
    store = feature_store(spark, f"{root}/store")
    apply_stream(stream_invoices(spark, data_dir), store, f"{root}/checkpoint")
    return store.table().select(*feat.KEYS, *feat.INVOICE_FEATURES)


SIGNAL_COLUMNS = ["client_id", "counter_number_nunique", "counter_code_nunique",
                  "counter_statue_mean", "invoice_count", "first_invoice_date",
                  "last_invoice_date", "client_duration_days"]


def stream_meter_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct meters and codes, mean status and billing span per training client."""
    root = job_dir(spark, data_dir, "streams", "meter_signal_state")
    store = signal_store(spark, f"{root}/store")
    source = conform(stream_table(spark, data_dir, "invoice_train"), schemas.INVOICE)
    apply_stream(source, store, f"{root}/checkpoint")
    return store.table().select(*SIGNAL_COLUMNS)


STREAM_METER_SIGNALS_SQL = f"""WITH {INVOICE_ROWS_CTE}
SELECT client_id, CAST(count(DISTINCT counter_number) AS BIGINT) AS counter_number_nunique,
       CAST(count(DISTINCT counter_code) AS BIGINT) AS counter_code_nunique,
       avg(status) AS counter_statue_mean, CAST(count(invoice_day) AS BIGINT) AS invoice_count,
       min(invoice_day) AS first_invoice_date, max(invoice_day) AS last_invoice_date,
       CAST(max(invoice_day) - min(invoice_day) AS INTEGER) AS client_duration_days
FROM inv_rows WHERE dataset = 'train' GROUP BY client_id"""


def stream_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each scored client's inspection tier once, as scores stream in."""
    root = job_dir(spark, data_dir, "streams", "risk_tiers")
    tiers = tr.triage(stream_table(spark, data_dir, "client_scores"))
    _run_until_done(tiers.writeStream.format("parquet")
                    .option("checkpointLocation", f"{root}/checkpoint"), f"{root}/list")
    return spark.read.parquet(f"{root}/list").select("client_id", "score", "tier", "suspect")


class Batch(NamedTuple):
    """Consecutive rows of one file; the name tells it apart from all others."""

    name: str
    dataset: str
    table: str
    path: str
    start: int


def listed_batches(spark: SparkSession, tables: list[tuple[str, str]],
                   schema, batch_rows: int) -> list[Batch]:
    """Split tables into batches of at most ``batch_rows`` consecutive rows of one file.

    ``tables`` holds (dataset, path) pairs.  A batch is named after its file,
    the file's size and time of change, and its first row, so its name stays
    when other files arrive.  One row per file reaches the driver.
    """
    out = []
    for dataset, table in tables:
        meta = F.col("_metadata")
        files = (spark.read.schema(schema).parquet(table)
                 .groupBy(meta["file_path"].alias("path"), meta["file_size"].alias("size"),
                          meta["file_modification_time"].cast("double").alias("changed"))
                 .agg(F.max(meta["row_index"]).alias("last")).orderBy("path").collect())
        out += [Batch(f"{f['path']}|{f['size']}|{f['changed']}|{start}", dataset, table, f["path"], start)
                for f in files for start in range(0, int(f["last"]) + 1, batch_rows)]
    return out


def batch_rows_of(spark: SparkSession, batches: list[Batch], schema, batch_rows: int) -> DataFrame:
    """The rows of some batches, read in one pass over their files and no others."""
    parts = []
    for dataset, table in dict.fromkeys((batch.dataset, batch.table) for batch in batches):
        chosen = [batch for batch in batches if (batch.dataset, batch.table) == (dataset, table)]
        wanted = spark.createDataFrame([(batch.path, batch.start) for batch in chosen], "_path string, _start bigint")
        path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
        rows = (spark.read.schema(schema).parquet(table)
                .where(path.isin(sorted({batch.path for batch in chosen})))
                .select(F.lit(dataset).alias("dataset"), "*", path.alias("_path"), (row - row % batch_rows).alias("_start")))
        parts.append(rows.join(F.broadcast(wanted), ["_path", "_start"], "left_semi").drop("_path", "_start"))
    return reduce(DataFrame.unionByName, parts)


def identified_batches(spark: SparkSession, tables: list[tuple[str, str]],
                       schema, batch_rows: int) -> list[tuple[str, DataFrame]]:
    """The name and rows of each of the ``listed_batches``."""
    return [(batch.name, batch_rows_of(spark, [batch], schema, batch_rows))
            for batch in listed_batches(spark, tables, schema, batch_rows)]


def refresh_invoice_features(spark: SparkSession, data_dir: str,
                             batch_rows: int = REFRESH_BATCH_ROWS) -> DataFrame:
    """Upsert the stored feature table from the batches it lacks; equals a full rebuild.

    Files are expected to be added, not replaced.  The store is kept per batch
    size, since a batch's rows depend on it.
    """
    root = job_dir(spark, data_dir, "invoice_feature_state", f"batch_rows={batch_rows}")
    store = feature_store(spark, root)
    tables = [(ds, table_path(data_dir, schemas.INVOICE_TABLE[ds])) for ds in schemas.DATASETS]
    batches = listed_batches(spark, tables, schemas.INVOICE, batch_rows)
    seen = store.seen()
    new = [batch for batch in batches if batch.name not in seen]
    for first in range(0, len(new), BATCHES_TOGETHER):
        together = new[first:first + BATCHES_TOGETHER]
        store.apply(batch_rows_of(spark, together, schemas.INVOICE, batch_rows), *(batch.name for batch in together))
    return store.table().select(*feat.KEYS, *feat.INVOICE_FEATURES)


ALERTS = "client_id string, signal string, reached bigint, value bigint, score double"


def _count_values(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number the new distinct values of a client and signal; from the second on, each is an alert."""
    (seen,) = state.get if state.exists else (0,)
    for batch in batches:
        reached = range(seen + 1, seen + len(batch) + 1)
        seen += len(batch)
        alerts = batch.assign(reached=reached).loc[lambda rows: rows["reached"] > 1]
        if len(alerts):
            yield alerts[["client_id", "signal", "reached", "value", "score"]]
    state.update((seen,))


def meter_alerts(invoices: DataFrame, watched: DataFrame) -> DataFrame:
    """A stream of alerts: a client of ``watched`` (client_id, score) is billed on a further meter or meter code.

    The values seen so far are spread over the cluster by client and value;
    only their number is kept per client, so a client may have any number of
    meters.  Nothing expires, as invoices may be years late.
    """
    signals = F.array(F.struct(F.lit("meter").alias("signal"), F.col("counter_number").alias("value")),
                      F.struct(F.lit("code").alias("signal"), F.col("counter_code").cast("bigint").alias("value")))
    values = (invoices.select("client_id", F.inline(signals))
              .where("value is not null and (signal = 'code' or value <> 0)")  # meter 0 is unknown
              .join(watched, "client_id").dropDuplicates(["client_id", "signal", "value"]))
    return values.groupBy("client_id", "signal").applyInPandasWithState(
        _count_values, ALERTS, "seen bigint", "append", GroupStateTimeout.NoTimeout)


def stream_meter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an alert whenever a client under surveillance turns up with a further meter or meter code."""
    root = job_dir(spark, data_dir, "streams", "meter_alerts")
    watched = read_scores(spark, data_dir).where(tr.under_surveillance()).select("client_id", "score")
    alerts = meter_alerts(stream_invoices(spark, data_dir).drop("dataset"), watched)
    _run_until_done(alerts.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", f"{root}/checkpoint"), f"{root}/alerts")
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts")
