"""Skew-safe rank operators against brute-force computations."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilowatch.operators.quantiles import exact_percentiles
from kilowatch.operators.ranks import count_below_quantile, take_smallest_per_group, value_bucket

groups = st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-50, 50))),
                  min_size=1, max_size=120)


def _brute_below(values, q):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    thr = float(np.quantile(np.array(vals, dtype=float), q))
    return sum(1 for v in vals if v < thr)


@settings(max_examples=25, deadline=None)
@given(groups, st.sampled_from([0.1, 0.25, 0.5, 0.9]))
def test_count_below_quantile_matches_numpy(spark, rows, q):
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r["g"]: r["below"] for r in count_below_quantile(df, ["g"], "v", q).collect()}
    for g in {g for g, _ in rows}:
        assert got.get(g) == _brute_below([v for gg, v in rows if gg == g], q)


def test_count_below_quantile_with_a_hot_group(spark):
    # One group holds most rows, with heavy ties and a long value range.
    rng = np.random.default_rng(7)
    hot = rng.integers(0, 1_000_000, 5000).tolist() + [0] * 3000
    rows = [(0, int(v)) for v in hot] + [(g, int(v)) for g in range(1, 40) for v in rng.integers(0, 99, 7)]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r["g"]: r["below"] for r in count_below_quantile(df, ["g"], "v", 0.1).collect()}
    for g in range(40):
        assert got[g] == _brute_below([v for gg, v in rows if gg == g], 0.1)


def test_value_bucket_is_monotone(spark):
    vals = [-1e12, -5000.0, -1.5, -1.0, -0.25, 0.0, 0.1, 1.0, 2.0, 3.0, 1e6, 1e15]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    buckets = [r[0] for r in df.select(value_bucket(F.col("v"))).collect()]
    assert buckets == sorted(buckets) and buckets[0] < 0 <= buckets[5]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.floats(-1e6, 1e6))),
                min_size=1, max_size=300),
       st.sampled_from([1, 10, 65536]))
def test_exact_percentiles_match_numpy(spark, rows, slices):
    # With few slices, many values are sorted within one.
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", probs, slices).collect()}
    for g in {g for g, _ in rows}:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert got[g]["count"] == len(vals)
        for i, p in enumerate(probs):
            if len(vals) == 0:
                assert got[g][f"p{i}"] is None
            else:
                assert math.isclose(got[g][f"p{i}"], float(np.quantile(vals, p)),
                                    rel_tol=1e-9, abs_tol=1e-6)


def test_exact_percentiles_of_a_large_group(spark):
    df = spark.range(20000).select((F.col("id") % 997 * 1.5).alias("v"), F.lit(1).alias("g"))
    r = exact_percentiles(df, ["g"], "v", [0.1, 0.5, 0.9], slices=50).first()
    vals = np.array([(i % 997) * 1.5 for i in range(20000)])
    for i, p in enumerate([0.1, 0.5, 0.9]):
        assert r[f"p{i}"] == float(np.quantile(vals, p))


def test_exact_percentiles_of_close_values_beside_outliers(spark):
    vals = [1000 + k * 1e-9 for k in range(3000)] + [1e300, -1e300, 1e-300, -0.0, float("inf"), float("nan"), float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    # 3007 values: the two NaN come last, after infinity
    r = exact_percentiles(df, [], "v", [0.0, 0.5, 3003 / 3006, 1.0]).first()
    ordered = sorted(v for v in vals if v == v)
    assert (r["count"], r["p0"], r["p1"], r["p2"]) == (3007, -1e300, ordered[1503], 1e300)
    assert math.isnan(r["p3"])


def test_exact_percentiles_never_gather_raw_values_by_group(spark, scratch):
    # Without broadcasts, as on large inputs, rows are dealt out by group only after they are counted.
    spark.range(50_000).selectExpr("id % 2 AS g", "sqrt(id) AS v").write.parquet(scratch + "/t")
    df = spark.read.parquet(scratch + "/t")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = exact_percentiles(df, ["g"], "v", [0.5])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = plan.splitlines()
    below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert below and all("Aggregate" in line or "Exchange" in line or "_bucket" in line or "_rank" in line
                         for line in below), plan


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(-2**62, 2**62)), min_size=1,
                max_size=200, unique_by=lambda t: t[1]),
       st.integers(0, 60))
def test_take_smallest_per_group(spark, rows, quota):
    df = spark.createDataFrame([(g, h, f"k{i}") for i, (g, h) in enumerate(rows)],
                               "g int, h long, key string")
    quotas = spark.createDataFrame([(0, quota), (1, quota // 2)], "g int, quota long")
    got = {r["key"] for r in take_smallest_per_group(df, "g", "h", "key", quotas, "sel", 4)
           .where("sel").collect()}
    want = set()
    for g, q in ((0, quota), (1, quota // 2)):
        mine = sorted((h, f"k{i}") for i, (gg, h) in enumerate(rows) if gg == g)
        want |= {k for _, k in mine[:q]}
    assert got == want
