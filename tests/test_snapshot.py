"""The written model input is reused only while the input files are unchanged."""

from pyspark.sql import functions as F

from kilowatch.plans.features import input_fingerprint, model_input_snapshot
from tests import fixtures


def _write_tables(spark, folder, invoices):
    clients = fixtures.clients(spark).drop("dataset")
    clients.write.mode("overwrite").parquet(f"{folder}/client_train.parquet")
    clients.drop("target").withColumn("client_id", F.concat(F.lit("t"), "client_id")) \
        .write.mode("overwrite").parquet(f"{folder}/client_test.parquet")
    invoices.write.mode("overwrite").parquet(f"{folder}/invoice_train.parquet")
    invoices.limit(0).write.mode("overwrite").parquet(f"{folder}/invoice_test.parquet")


def test_snapshot_follows_input_changes(spark, scratch):
    folder = scratch + "/data"
    invoices = fixtures.invoices(spark).drop("dataset")
    _write_tables(spark, folder, invoices)
    before = input_fingerprint(spark, folder)
    first = {r["client_id"]: r["invoice_count"] for r in model_input_snapshot(spark, folder).collect()}
    assert first["c2"] == 1
    # The invoice extract is redelivered with one more invoice for c2.
    extra = invoices.where(F.col("client_id") == "c2").withColumn("invoice_date", F.lit("2018-09-15"))
    invoices.unionByName(extra).write.mode("overwrite").parquet(scratch + "/staged")
    spark.read.parquet(scratch + "/staged").write.mode("overwrite") \
        .parquet(f"{folder}/invoice_train.parquet")
    assert input_fingerprint(spark, folder) != before
    again = {r["client_id"]: r["invoice_count"] for r in model_input_snapshot(spark, folder).collect()}
    assert again["c2"] == 2
