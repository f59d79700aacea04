"""Duplicate detection keeps rows apart when their hashes collide."""

from pyspark.sql import functions as F

from kilowatch.operators.quality import duplicate_rows


def test_hash_collisions_do_not_merge_rows(spark):
    # The hash skips NULLs, so these two different rows hash alike.
    rows = [(None, "a"), ("a", None), ("b", "b"), ("b", "b"), ("b", "b"), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    got = {(r["x"], r["y"]): r["copies"] for r in duplicate_rows(df, ["x", "y"]).collect()}
    assert got == {("b", "b"): 3, (None, None): 2}


def test_few_repeated_rows_do_not_move_all_others(spark, scratch):
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("x"))
    rows.unionByName(rows.limit(3)).write.parquet(f"{scratch}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)
    try:
        found = duplicate_rows(spark.read.parquet(f"{scratch}/rows"), ["x"])
        assert [row["copies"] for row in found.collect()] == [2, 2, 2]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
