"""Invoice and client features on hand-made rows with known answers."""

import pytest

from kilowatch.operators import features as feat
from tests import fixtures


@pytest.fixture(scope="module")
def model_input(spark):
    return {r["client_id"]: r.asDict() for r in
            feat.model_input(fixtures.clients(spark), fixtures.invoices(spark)).collect()}


EXPECTED = {
    "creation_month": (12, 2, 2, 6),
    "total_consumption_mean": (32.5, 50, 0, None),
    "total_consumption_std": (45.7347, None, None, None),
    "total_consumption_sum": (130, 50, 0, None),
    "consumption_per_month_max": (2000, 24.8756, 0, None),
    "index_diff_min": (-99990, 50, 0, None),
    "counter_statue_mean": (0.3333, 5, None, None),
    "counter_statue_nunique": (2, 1, 0, None),
    "counter_number_nunique": (2, 1, 1, None),
    "invoice_count": (4, 1, 1, None),
    "client_duration_days": (366, 0, 0, None),
    "avg_invoice_frequency": (91.2718, 0, 0, None),
    "zero_consumption_ratio": (0.25, 0, 0.5, None),
    "low_consumption_ratio": (0.25, 0, 0, None),
    "consumption_volatility": (1.4068, None, None, None),
    "counter_type_mode": ("ELEC", "GAZ", "UNKNOWN", None),
}


@pytest.mark.parametrize("feature", sorted(EXPECTED))
def test_worked_feature_values(model_input, feature):
    for client, expected in zip(("c1", "c2", "c3", "c4"), EXPECTED[feature]):
        got = model_input[client][feature]
        if expected is None or isinstance(expected, str):
            assert got == expected, (client, got)
        else:
            assert got == pytest.approx(expected, abs=1e-4), (client, got)


def test_unknown_clients_and_missing_keys_drop_out(spark, model_input):
    assert set(model_input) == {"c1", "c2", "c3", "c4"}
    ids = {r["client_id"] for r in feat.invoice_features(fixtures.invoices(spark)).collect()}
    assert ids == {"c1", "c2", "c3", "orphan"}


def test_feature_order_has_51_model_inputs():
    assert len(feat.MODEL_FEATURES) == 51
    assert len(feat.INVOICE_FEATURES) == 45
    assert feat.MODEL_FEATURES[:6] == ["disrict", "client_catg", "region", "creation_year",
                                       "creation_month", "client_age_years"]


def test_repeated_client_rows_collapse(spark):
    doubled = fixtures.clients(spark).unionByName(fixtures.clients(spark))
    assert feat.client_features(doubled).count() == 4


def test_features_do_not_depend_on_partitioning(spark):
    inv = fixtures.invoices(spark)
    a = sorted(map(tuple, feat.invoice_features(inv.repartition(1)).collect()))
    b = sorted(map(tuple, feat.invoice_features(inv.repartition(7, "counter_number")).collect()))
    assert a == b
