"""Physical-plan properties that matter on large inputs."""

import pytest

from kilowatch.plans import features, profiling, quality, scores


@pytest.mark.parametrize("job", [features.invoice_features, quality.shared_meter_numbers,
                                 scores.roc_auc, profiling.describe_numeric_columns])
def test_no_python_evaluation(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_invoice_features_share_one_value_count_shuffle(spark, sf001):
    df = features.invoice_features(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final, final


def test_training_queries_read_training_tables_only(spark, sf001):
    plan = profiling.meter_change_leaderboard(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "invoice_train" in plan and "invoice_test" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = quality.shared_meter_numbers(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<client_id:string,counter_number:bigint>" in plan
