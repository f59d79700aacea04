"""Exact ids, strict parsing, repeatable fits and sizes that used to matter."""

from pyspark.sql import functions as F

from kilowatch.functions.parsing import parse_dmy_date, parse_iso_date, parse_number
from kilowatch.operators import features as feat
from kilowatch.plans import scores
from kilowatch.sources.tables import read_csv_table, replace_submission
from pyspark.sql import types as T


def test_text_with_a_final_line_break_is_no_number_or_date(spark):
    df = spark.createDataFrame([("5\n", "2019-02-28\n", "28/02/2019\n")], "n string, i string, d string")
    row = df.select(F.regexp_extract("n", "5", 0), parse_iso_date("i"), parse_dmy_date("d"), parse_number("n")).first()
    assert row[0] == "5" and row[1:] == (None, None, None)


def test_submission_keeps_ids_exactly(spark, scratch):
    ids = ["plain", " outer ", 'quo"te', "com,ma", "line\nbreak", "", "back\\slash"]
    rows = spark.createDataFrame([(x, 0.5) for x in ids] + [("unscored", None)], "client_id string, target double")
    got = replace_submission(rows, scratch + "/out")
    assert {(r.client_id, r.target) for r in got.collect()} == {(x, 0.5) for x in ids} | {("unscored", None)}


def test_whole_numbers_with_a_zero_fraction_are_read_from_csv(spark, scratch):
    spark.createDataFrame([("b,a",), ("x,11.0",), ("n/a,7",), ("y,7.5",)], "line string").coalesce(1) \
        .write.text(scratch + "/t.csv")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    assert {tuple(r) for r in read_csv_table(spark, scratch + "/t.csv", schema).collect()} == {
        (11, "x"), (7, None), (None, "y")}


def test_distinct_meters_up_to_100_are_off_by_one_at_most(spark):
    rows = spark.range(2_000 * 90).select(F.lit("train").alias("dataset"), (F.col("id") % 2_000).cast("string").alias("client_id"),
                                          F.col("id").alias("counter_number"), (F.col("id") % 7).cast("int").alias("counter_code"))
    worst = feat.approx_distinct_meters(rows).agg(F.max(F.abs(F.col("meters") - 90))).first()[0]
    assert worst <= 1


def test_triage_without_scores_has_no_rows(spark, scratch):
    spark.createDataFrame([], "client_id string, label double, score double").write.parquet(
        scratch + "/client_scores.parquet")
    assert scores.inspection_triage(spark, scratch).count() == 0
