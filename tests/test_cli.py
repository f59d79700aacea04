"""The command-line runner writes a job's result and never replaces a path."""

import pytest

from kilowatch.__main__ import main


def test_cli_writes_and_refuses_existing_output(spark, sf001, scratch):
    out = scratch + "/roi"
    assert main(["inspection_roi", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(Exception):
        main(["inspection_roi", sf001, "--output", out])
    assert spark.read.parquet(out).count() == 1


def test_cli_prints(sf001, capsys):
    assert main(["risk_tier_counts", sf001, "--show", "4"]) == 0
    assert "tier" in capsys.readouterr().out
