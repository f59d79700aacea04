"""Reading extracts by column name, missing-value tokens, CSV round trips."""

import pytest

from kilowatch import schemas
from kilowatch.sources.tables import conform, read_csv_table, write_csv


def test_csv_columns_bound_by_name(spark, scratch):
    path = scratch + "/clients.csv"
    with open(path, "w") as f:
        # Made-up client rows in a different column order, with missing tokens.
        f.write("target,creation_date,region,client_id,client_catg,disrict\n")
        f.write("1,31/12/1994,101,c1,11,60\n")
        f.write("NA,,N/A,c2,12,61\n")
        f.write("0.0,1/2/2003,x,c3,51,62\n")
    df = read_csv_table(spark, path, schemas.CLIENT_TRAIN)
    assert df.columns == [f.name for f in schemas.CLIENT_TRAIN.fields]
    rows = {r["client_id"]: r for r in df.collect()}
    assert rows["c1"]["region"] == 101 and rows["c1"]["target"] == 1.0
    assert rows["c2"]["target"] is None and rows["c2"]["creation_date"] is None
    assert rows["c3"]["region"] is None and rows["c3"]["target"] == 0.0


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([("c1",)], "client_id string")
    with pytest.raises(ValueError):
        conform(df, schemas.CLIENT_TRAIN)


def test_submission_round_trip(spark, scratch):
    sub = spark.createDataFrame([("test_Client_1", 0.00052), ("test_Client_2", None)],
                                "client_id string, target double")
    write_csv(sub, scratch + "/sub", single_file=True)
    back = spark.read.schema("client_id string, target double").option("header", True) \
        .csv(scratch + "/sub")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, sub.collect()), key=str)
    header = spark.read.text(scratch + "/sub").first()[0]
    assert header == "client_id,target"


def test_csv_delivery_loads_into_typed_tables(spark, scratch):
    from kilowatch.plans import ingest
    text = 'a "b",\n c '
    for name, schema in schemas.RAW_TABLES.items():
        row = [text if f.name == "client_id" else "n/a" if f.name == "creation_date" else
               "7.5" if f.name == "region" else "11.0" for f in schema.fields]
        df = spark.createDataFrame([row], [f.name for f in schema.fields])
        write_csv(df.select(*reversed(df.columns)), f"{scratch}/{name}.csv")
    row = ingest.load_csv_extracts(spark, scratch).where("dataset = 'test'").first()
    assert row.client_id == text and row.counter_number == 11 and row.counter_statue == "11.0"
    out = ingest.extracts_dir(spark, scratch)
    client = spark.read.parquet(f"{out}/client_train.parquet").first()
    assert (client.region, client.creation_date, client.target) == (None, None, 11.0)
    problems = spark.read.parquet(f"{out}/unconverted").collect()
    assert {(r.table_name, r.column_name, r.value, r.rows) for r in problems} == {
        (name, "region", "7.5", 1) for name in ("client_train", "client_test")}
