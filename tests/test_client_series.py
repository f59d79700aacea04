"""Consumption breaks and synthetic frauds against plain versions, on made-up rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatch import schemas
from kilowatch.operators import seasons
from kilowatch.operators.balance import balanced, nearest
from tests import fixtures


def plain_cuts(y):
    """Begins of the segments by trying every way to cut."""
    n = len(y)
    noise = np.mean(np.diff(y) ** 2) / 2 if n > 1 else 0
    options = []
    for number in range(n // 3 if n >= 3 and noise else 1):
        for inner in itertools.combinations(range(3, n - 2), number):
            ends = [0, *inner, n]
            if all(b - a >= 3 for a, b in zip(ends, ends[1:])) or n < 3:
                cost = sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(ends, ends[1:]))
                options.append((round(cost + (number + 1) * 3 * np.log(n) * noise, 7), number, inner))
    return [0, *min(options)[2]] if options else [0]


def test_cuts_equal_trying_every_way():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 5, 6, 7, 10, 14):
        y = rng.integers(0, 4, (60, n)) * 10.0 + np.where(np.arange(n) >= n // 2, rng.integers(0, 4, (60, 1)) * 40.0, 0)
        y[0] = 7.3
        begins = seasons.cuts(y)
        assert [np.flatnonzero(row).tolist() for row in begins] == [plain_cuts(row) for row in y]


def test_a_planted_break_is_found_and_steady_clients_have_none(spark):
    row = lambda client, month, used: (client, f"2020-{month:02d}-15", 11, 1, "0", 200, 6, 1.0, used, 0, 0, 0, 0, 0, 1, "ELEC")
    used = [100] * 4 + [20] * 4
    rows = [row("tampered", m + 1, u) for m, u in enumerate(used)] + [row("steady", m + 1, 100) for m in range(8)]
    rows += [row("tampered", 1, 0), (*row("unbilled", 3, 5)[:14], 0, "ELEC"), row(None, 3, 5)]
    invoices = spark.createDataFrame(rows, schemas.INVOICE).withColumn("dataset", F.lit("train"))
    rates = seasons.monthly_rates(invoices.where("not (client_id = 'tampered' and consommation_level_1 = 0)"))
    flat = spark.range(1, 13).select(F.col("id").cast("int").alias("calendar_month"), F.lit(1.0).alias("factor"))
    found = sorted((r.client_id, r.segment, str(r.first_month), str(r.last_month), r.months, r.level)
                   for r in seasons.consumption_breaks(rates, flat).collect())
    assert found == [("steady", 1, "2020-01-01", "2020-08-01", 8, 100.0), ("tampered", 1, "2020-01-01", "2020-04-01", 4, 100.0),
                     ("tampered", 2, "2020-05-01", "2020-08-01", 4, 20.0)]
    factors = {r.calendar_month: r.factor for r in seasons.season_factors(rates).collect()}
    assert len(factors) == 12 and factors[1] == 1.0 and factors[5] == pytest.approx(0.6) and factors[12] == 1.0
    assert seasons.consumption_breaks(rates.limit(0), seasons.season_factors(rates.limit(0))).count() == 0
    assert seasons.monthly_rates(fixtures.invoices(spark)).where("client_id = 'c1'").count() == 3


@pytest.fixture(scope="module")
def clients(spark):
    rng = np.random.default_rng(2)
    rows = [(f"c{i:03d}", float(i < 40), *rng.normal(size=3).tolist()) for i in range(150)] + [("d1", 1.0, 0.0, 0.0, 0.0)] * 1
    return spark.createDataFrame(rows, "client_id string, target double, a double, b double, c double")


def test_synthetic_frauds_lie_between_near_ones(clients):
    got = balanced(clients, ["a", "b", "c"]).collect()
    real = {r.client_id: np.array([r.a, r.b, r.c]) for r in got if r.copy == 0}
    frauds = sorted(r.client_id for r in got if r.copy == 0 and r.target == 1)
    made = [r for r in got if r.copy > 0]
    assert len(real) == clients.count() and sum(r.target == 0 for r in got) == sum(r.target == 1 for r in got)
    copies = [sum(r.client_id == c for r in made) for c in frauds]
    assert max(copies) - min(copies) <= 1
    for r in made:
        near = sorted((np.linalg.norm(real[r.client_id] - real[o]), o) for o in frauds if o != r.client_id)[:5]
        assert r.neighbour_id in {o for _, o in near} and 0 <= r.share < 1
        a, b = real[r.client_id], real[r.neighbour_id]
        assert np.allclose([r.a, r.b, r.c], a + r.share * (b - a))
    again = balanced(clients.orderBy(F.rand(3)).repartition(5), ["a", "b", "c"]).collect()
    assert sorted(got, key=str) == sorted(again, key=str)


def test_too_few_or_too_many_frauds_add_nothing(clients):
    few = clients.where("target = 0 or client_id = 'd1'")
    assert balanced(few, ["a", "b", "c"]).count() == few.count()
    many = clients.where("target = 1 or client_id < 'c060'")
    assert balanced(many, ["a", "b", "c"]).count() == many.count()


def test_neighbours_in_many_leaves(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 3))
    x[:150] = x[0]  # many equal rows, which no cut can part
    rows = spark.createDataFrame([(f"p{i:03d}", *row) for i, row in enumerate(x.tolist())], "id string, a double, b double, c double")
    found = nearest(rows, "id", ["a", "b", "c"], leaf_rows=60).collect()
    distance = ((x[:, None] - x) ** 2).sum(axis=2)
    np.fill_diagonal(distance, np.inf)
    fifth = np.sort(distance, axis=1)[:, 4]
    right = [distance[int(r.id[1:]), int(o[1:])] <= fifth[int(r.id[1:])] + 1e-9 for r in found for o in r.neighbours]
    assert len(right) == 5 * 600 and np.mean(right) > 0.95
