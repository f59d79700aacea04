"""Evaluation and triage operators on the eight hand-made scores."""

import pytest
from pyspark.sql import functions as F

from kilowatch.operators import evaluation as ev
from kilowatch.operators import triage as tr
from tests import fixtures


def test_confusion_matrix(spark):
    got = {(r["label"], r["predicted"]): r["clients"]
           for r in ev.confusion_matrix(fixtures.scores(spark)).collect()}
    assert got == {(0.0, 0.0): 4, (0.0, 1.0): 1, (1.0, 0.0): 1, (1.0, 1.0): 2}


def test_confusion_matrix_keeps_empty_cells(spark):
    one_class = fixtures.scores(spark).where(F.col("label") == 0)
    got = {(r["label"], r["predicted"]): r["clients"]
           for r in ev.confusion_matrix(one_class).collect()}
    assert got[(1.0, 1.0)] == 0 and got[(1.0, 0.0)] == 0 and len(got) == 4


def test_classification_report(spark):
    rows = {r["row"]: r for r in ev.classification_report(fixtures.scores(spark)).collect()}
    for metric in ("precision", "recall", "f1"):
        assert rows["0"][metric] == pytest.approx(0.8)
        assert rows["1"][metric] == pytest.approx(2 / 3)
    assert rows["accuracy"]["f1"] == pytest.approx(0.75)
    assert rows["accuracy"]["precision"] is None
    assert rows["0"]["support"] == 5 and rows["1"]["support"] == 3
    assert rows["macro avg"]["support"] == 8


def test_report_zero_denominators_are_zero(spark):
    none_flagged = fixtures.scores(spark).withColumn("score", F.lit(0.1))
    rows = {r["row"]: r for r in ev.classification_report(none_flagged).collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["f1"] == 0.0


def test_roc_auc_and_laws(spark):
    s = fixtures.scores(spark)
    r = ev.roc_auc(s).first()
    assert r["auc"] == pytest.approx(12.5 / 15) and (r["positives"], r["negatives"]) == (3, 5)
    squashed = s.withColumn("score", F.col("score") * F.col("score") * 0.5)
    assert ev.roc_auc(squashed).first()["auc"] == pytest.approx(12.5 / 15)
    flipped = s.withColumn("label", 1 - F.col("label"))
    assert ev.roc_auc(flipped).first()["auc"] == pytest.approx(1 - 12.5 / 15)
    assert ev.roc_auc(s.where(F.col("label") == 1)).first()["auc"] is None


def test_approx_roc_auc_is_close(spark):
    r = ev.approx_roc_auc(fixtures.scores(spark)).first()
    assert abs(r["auc"] - 12.5 / 15) <= 0.01


def test_tiers(spark):
    got = {r["tier"]: r["clients"] for r in tr.tier_counts(fixtures.scores(spark)).collect()}
    assert got == {"high": 1, "medium": 2, "watch": 2, "none": 3}
    flags = {r["client_id"]: (r["tier"], r["suspect"])
             for r in tr.triage(fixtures.scores(spark)).collect()}
    assert flags["s2"] == ("medium", True) and flags["s4"] == ("watch", False)


def test_suspects_and_roi(spark):
    s = tr.suspect_summary(fixtures.scores(spark)).first()
    assert (s["scored"], s["suspects"], s["share"]) == (8, 3, 0.375)
    many = spark.range(482).select(F.lit(0.9).alias("score"))
    r = tr.inspection_roi(many).first()
    assert (r["recovery"], r["cost"], r["net"]) == pytest.approx((149420, 24100, 125320))
    assert r["roi"] == pytest.approx(5.2)


def test_histogram(spark):
    vals = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "score double")
    got = [r["rows"] for r in tr.histogram(vals, "score", 2).orderBy("bin").collect()]
    assert got == [1, 2]
    const = spark.createDataFrame([(0.3,), (0.3,)], "score double")
    h = tr.histogram(const, "score", 50).orderBy("bin").collect()
    assert len(h) == 50 and sum(r["rows"] for r in h) == 2
    assert h[0]["lower"] == pytest.approx(-0.2) and h[-1]["upper"] == pytest.approx(0.8)


def test_summary_quartiles(spark):
    vals = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = tr.summary(vals, "x").first()
    assert r["count"] == 4
    assert (r["q25"], r["q50"], r["q75"]) == pytest.approx((1.75, 2.5, 4.75))


def test_top_k_orders_ties_by_id(spark):
    rows = tr.top_k(fixtures.scores(spark), 5).orderBy("rank").collect()
    assert [r["client_id"] for r in rows] == ["s1", "s2", "s3", "s4", "s5"]
