"""Calibration, random audits, tier history and dossiers on small made-up tables."""

import datetime
import random

import numpy as np
import pytest

from kilowatch import schemas
from kilowatch.operators import history
from kilowatch.operators.audits import weighted_draw
from kilowatch.operators.calibration import calibrated, isotonic_fit
from kilowatch.plans import scores
from tests import fixtures


def plain_isotonic(rows):
    """{score: fitted value} by the max-min formula over all stretches."""
    points = sorted({s for _, s in rows})
    mean = lambda a, b: np.mean([label for label, s in rows if a <= s <= b])
    return {s: max(min(mean(a, b) for b in points if b >= s) for a in points if a <= s) for s in points}


def test_calibration_equals_plain_isotonic_regression(spark):
    draw = random.Random(5)
    rows = [(float(draw.random() < s / 40), s / 40) for s in (draw.randrange(41) for _ in range(150))]
    odd = [(None, 0.013), (None, 2.0), (None, -1.0), (float("nan"), 0.5), (1.0, None), (1.0, float("nan"))]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows + odd)], "id int, label double, score double")
    got = calibrated(table, isotonic_fit(table.repartition(5))).collect()
    fitted = plain_isotonic(rows)
    assert len(got) == len(rows + odd)
    known = [r for r in got if r.id < len(rows)]
    assert all(r.calibrated == pytest.approx(fitted[r.score], abs=1e-12) for r in known)
    assert np.mean([r.calibrated for r in known]) == pytest.approx(np.mean([label for label, _ in rows]))
    by_id = {r.id - len(rows): r.calibrated for r in got}
    assert by_id[1] == max(fitted.values()) and by_id[2] == min(fitted.values()) and by_id[4] is None
    assert by_id[0] == pytest.approx(np.interp(0.013, list(fitted), list(fitted.values())))
    ordered = [r.calibrated for r in sorted((r for r in got if r.calibrated is not None), key=lambda r: r.score)]
    assert ordered == sorted(ordered)


def test_calibration_interpolates_and_needs_outcomes(spark):
    table = spark.createDataFrame([(0.0, 0.1), (1.0, 0.2), (0.0, 0.3), (1.0, 0.4), (None, 0.15)], "label double, score double")
    found = {r.score: r.calibrated for r in calibrated(table, isotonic_fit(table)).collect()}
    assert found == pytest.approx({0.1: 0.0, 0.2: 0.5, 0.3: 0.5, 0.4: 1.0, 0.15: 0.25})
    unknown = table.where("label is null")
    assert [r.calibrated for r in calibrated(unknown, isotonic_fit(unknown)).collect()] == [None]


def test_audits_follow_the_weights(spark):
    pool = spark.createDataFrame([(f"c{i}", 0.5 if i % 2 else 0.4) for i in range(41)], "client_id string, score double")
    draw = lambda rows, seed: {r.draw: r.client_id for r in weighted_draw(rows, "score", "client_id", 0.5, seed=seed).collect()}
    drawn = draw(pool, 42)
    assert sorted(drawn) == [1, 2, 3, 4, 5] and len(set(drawn.values())) == 5
    assert draw(pool.orderBy("score").repartition(7), 42) == drawn != draw(pool, 43)
    assert draw(pool.limit(0), 42) == {}
    # many pairs of clients at once: the heavier of each comes first 0.5 / 0.9 of the time
    pairs = spark.range(20_000).selectExpr("concat('c', id) AS client_id", "0.4 + id % 2 / 10.0D AS score")
    first = weighted_draw(pairs, "score", "client_id", 0.5, one_in=20).where("score > 0.45").count()
    assert abs(first / 1_000 - 0.5 / 0.9) < 0.05


def test_history_tells_the_tiers_of_every_run(spark, scratch):
    runs = [{"a": 0.8, "b": 0.8, "c": 0.8, "d": 0.4, "e": None}, {"a": 0.4, "b": 0.9, "d": 0.35, "e": 0.1, "f": float("nan")},
            {"a": 0.8, "b": 0.9, "c": 0.6, "e": None}]
    expected = {}
    for run, found in enumerate(runs, 1):
        table = spark.createDataFrame(list(found.items()), "client_id string, score double")
        for _ in range(2):  # the second time changes nothing
            history.merge_run(table, scratch + "/h", run)
        tier = lambda s: "high" if s > 0.7 else "medium" if s > 0.5 else "watch" if s > 0.3 else "none"
        expected[run] = {c: tier(s) for c, s in found.items() if s is not None and s == s}
        whole = history.tier_history(history.read_changes(spark, scratch + "/h"))
        for earlier, tiers in expected.items():
            assert {tuple(r) for r in history.tiers_at(whole, earlier).collect()} == set(tiers.items())
    rows = {tuple(r) for r in whole.where("client_id in ('a', 'b', 'c')").collect()}
    assert rows == {("a", "high", 1, 2), ("a", "watch", 2, 3), ("a", "high", 3, None), ("b", "high", 1, None),
                    ("c", "high", 1, 2), ("c", "medium", 3, None)}


def test_dossiers_list_each_bill_once_newest_first(spark, scratch):
    fixtures.clients(spark).drop("dataset", "target").unionAll(
        fixtures.clients(spark).drop("dataset", "target")).write.parquet(scratch + "/d/client_test.parquet")
    rows = fixtures.invoices(spark).drop("dataset")
    invalid = spark.createDataFrame([("c3", "2019-02-30", 11, 1, "0", 200, 6, 1.0, 0, 0, 0, 0, 1, 1, 4, "GAZ")], schemas.INVOICE)
    rows.union(rows).union(invalid).write.parquet(scratch + "/d/invoice_test.parquet")
    spark.createDataFrame([("c1", None, 0.9), ("c3", None, 0.6), ("c4", None, 0.7), ("c2", None, float("nan")), ("x", None, 1.0)],
                          schemas.CLIENT_SCORES).write.parquet(scratch + "/d/client_scores.parquet")
    found = {r.client_id: r for r in scores.suspect_dossiers(spark, scratch + "/d").collect()}
    assert {c: r.tier for c, r in found.items()} == {"c1": "high", "c3": "medium", "c4": "medium"}
    assert [b.invoice_date for b in found["c1"].bills] == [datetime.date(2021, 1, 1), *(datetime.date(2020, m, 1) for m in (9, 5, 1))]
    assert [(b.invoice_date, b.total_consumption) for b in found["c3"].bills] == [(datetime.date(2019, 3, 1), 0), (None, None)]
    assert found["c4"].bills == [] and found["c1"].region == 101
