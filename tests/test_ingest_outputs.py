"""Side outputs of the ingest and export jobs on the sf0.01 tables."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kilowatch.functions.parsing import parse_dmy_date
from kilowatch.plans import ingest, scores
from kilowatch.session import job_dir
from kilowatch.sources.tables import read_clients, read_invoices


def test_invoice_rows_are_kept_or_quarantined(spark, sf001):
    clean = ingest.ingest_invoices(spark, sf001)
    quarantine = spark.read.parquet(job_dir(spark, sf001, "ingest", "invoices", "quarantine"))
    raw = read_invoices(spark, sf001)
    assert clean.count() + quarantine.count() == raw.count()
    reasons = {r["reason"]: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert set(reasons) <= {"missing client_id", "invalid invoice_date"}
    assert reasons["missing client_id"] == raw.where(F.col("client_id").isNull()).count()


def test_invoices_are_written_without_a_sort_by_dataset(spark, sf001, monkeypatch):
    def divided(writer, *columns):
        raise AssertionError(f"a writer that divides rows by {columns} sorts them first")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", divided)
    clean = ingest.ingest_invoices(spark, sf001)
    expected = ingest.convert_invoices(read_invoices(spark, sf001))
    count = lambda rows: {row["dataset"]: row["count"] for row in rows.groupBy("dataset").count().collect()}
    assert count(clean) == count(expected)


def test_unreadable_signups_are_reported(spark, sf001):
    clean = ingest.ingest_clients(spark, sf001)
    report = spark.read.parquet(job_dir(spark, sf001, "ingest", "clients", "unreadable_signups"))
    raw = read_clients(spark, sf001)
    expected = raw.where(F.col("creation_date").isNotNull()
                         & parse_dmy_date("creation_date").isNull()).count()
    assert report.count() == expected
    assert clean.count() == raw.select("dataset", "client_id").distinct().count()


def test_written_submission_and_inspection_list(spark, sf001):
    sub = scores.export_submission(spark, sf001)
    path = job_dir(spark, sf001, "submission_from_scores")
    header = spark.read.text(path).where(F.col("value").startswith("client_id")).first()[0]
    assert header == "client_id,target"
    ids = read_clients(spark, sf001, ("test",)).select("client_id").distinct().count()
    assert sub.count() == ids
    tiers = scores.inspection_triage(spark, sf001)
    assert tiers.where(F.col("suspect") != (F.col("score") > 0.5)).count() == 0
