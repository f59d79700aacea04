"""Queries without an SQL specification, checked against brute force within their bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from kilowatch.plans import features, modelling, scores
from kilowatch.sources.tables import read_invoices, read_scores


def test_approx_distinct_meters_within_bounds(spark, sf001):
    approx = features.approx_distinct_meters(spark, sf001)
    exact = (read_invoices(spark, sf001).where(F.col("client_id").isNotNull())
             .groupBy("dataset", "client_id")
             .agg(F.count_distinct("counter_number").alias("em"),
                  F.count_distinct("counter_code").alias("ec")))
    rows = approx.join(exact, ["dataset", "client_id"], "full").collect()
    assert all(r["meters"] is not None and r["em"] is not None for r in rows)
    for r in rows:
        for est, true in ((r["meters"], r["em"]), (r["codes"], r["ec"])):
            bound = 1 if true <= 100 else 0.05 * true
            assert abs(est - true) <= bound, r


def _ranked(values):
    return np.sort(np.array(values, dtype=float))


def test_approx_feature_medians_within_rank_bounds(spark, sf001):
    approx = {r["feature"]: r for r in modelling.approx_feature_medians(spark, sf001).collect()}
    exact = {r["feature"]: r for r in modelling.train_feature_medians(spark, sf001).collect()}
    train = modelling._encoded_train(spark, sf001).toPandas()
    assert len(approx) == 51
    for f, r in approx.items():
        vals = _ranked(train[f].dropna())
        n = len(vals)
        assert r["non_null"] == exact[f]["non_null"] == n
        if n == 0:
            assert r["median"] == 0
            continue
        lo = vals[min(max(math.floor(0.499 * n), 1), n) - 1]
        hi = vals[min(max(math.ceil(0.501 * n), 1), n) - 1]
        assert lo <= r["median"] <= hi, f


def test_approx_score_quantiles(spark, sf001):
    got = scores.approx_score_quantiles(spark, sf001).orderBy("p").collect()
    vals = _ranked([r["score"] for r in read_scores(spark, sf001).collect() if r["score"] is not None])
    n = len(vals)
    observed = set(vals.tolist())
    assert [r["p"] for r in got] == pytest.approx([0.1 * i for i in range(1, 10)])
    prev = -math.inf
    for r in got:
        p = r["p"]
        lo = vals[min(max(math.floor((p - 0.001) * n), 1), n) - 1]
        hi = vals[min(max(math.ceil((p + 0.001) * n), 1), n) - 1]
        assert lo <= r["value"] <= hi and r["value"] in observed and r["value"] >= prev
        prev = r["value"]


def test_approx_roc_auc_close_to_exact(spark, sf001):
    a = scores.approx_roc_auc(spark, sf001).first()
    e = scores.roc_auc(spark, sf001).first()
    assert (a["positives"], a["negatives"]) == (e["positives"], e["negatives"])
    assert abs(a["auc"] - e["auc"]) <= 0.01
