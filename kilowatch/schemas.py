"""Declared schemas of the billing extracts and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

CLIENT_TRAIN = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("disrict", T.IntegerType()),
    T.StructField("client_catg", T.IntegerType()),
    T.StructField("region", T.IntegerType()),
    T.StructField("creation_date", T.StringType()),
    T.StructField("target", T.DoubleType()),
])

CLIENT_TEST = T.StructType([f for f in CLIENT_TRAIN.fields if f.name != "target"])

INVOICE = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("tarif_type", T.IntegerType()),
    T.StructField("counter_number", T.LongType()),
    T.StructField("counter_statue", T.StringType()),
    T.StructField("counter_code", T.IntegerType()),
    T.StructField("reading_remarque", T.IntegerType()),
    T.StructField("counter_coefficient", T.DoubleType()),
    T.StructField("consommation_level_1", T.LongType()),
    T.StructField("consommation_level_2", T.LongType()),
    T.StructField("consommation_level_3", T.LongType()),
    T.StructField("consommation_level_4", T.LongType()),
    T.StructField("old_index", T.LongType()),
    T.StructField("new_index", T.LongType()),
    T.StructField("months_number", T.IntegerType()),
    T.StructField("counter_type", T.StringType()),
])

CLIENT_SCORES = T.StructType([
    T.StructField("client_id", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])

# Scores of the run before client_scores.
CLIENT_SCORES_PREVIOUS = T.StructType([f for f in CLIENT_SCORES.fields if f.name != "label"])

# Raw tables by name, as delivered in one folder.
RAW_TABLES = {
    "client_train": CLIENT_TRAIN,
    "client_test": CLIENT_TEST,
    "invoice_train": INVOICE,
    "invoice_test": INVOICE,
    "client_scores": CLIENT_SCORES,
}

# The two datasets: the labelled training clients and the unlabelled test ones.
DATASETS = ("train", "test")
CLIENT_TABLE = {"train": "client_train", "test": "client_test"}
INVOICE_TABLE = {"train": "invoice_train", "test": "invoice_test"}
