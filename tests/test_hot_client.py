"""Invoice features when one client holds a third of all invoice rows.

The tables are generated by the test (made-up clients and invoices) and the
result is compared with the SQL specification run by DuckDB over the same files.
"""

import numpy as np
import pandas as pd

from kilowatch import schemas
from kilowatch.plans import features
from tests.compare import assert_same, duck


def _invoices(rng, n, hot_share, prefix):
    clients = np.where(rng.random(n) < hot_share, f"{prefix}_Client_0",
                       [f"{prefix}_Client_{i}" for i in rng.integers(1, 400, n)])
    levels = rng.integers(0, 900, (n, 4))
    levels[rng.random(n) < 0.2] = 0            # zero consumption, many ties
    df = pd.DataFrame({
        "client_id": clients,
        "invoice_date": [f"{y}-{m:02d}-{d:02d}" for y, m, d in
                         zip(rng.integers(2005, 2025, n), rng.integers(1, 13, n), rng.integers(1, 29, n))],
        "tarif_type": rng.integers(10, 15, n).astype("int32"),
        "counter_number": rng.integers(0, 3000, n),
        "counter_statue": rng.choice(["0", "1", "5", "A", " 1", "1e1", None], n),
        "counter_code": rng.integers(200, 210, n).astype("int32"),
        "reading_remarque": rng.choice([6, 8, 9], n).astype("int32"),
        "counter_coefficient": rng.choice([1.0, 3.0], n),
        "consommation_level_1": levels[:, 0], "consommation_level_2": levels[:, 1],
        "consommation_level_3": levels[:, 2], "consommation_level_4": levels[:, 3],
        "old_index": rng.integers(0, 10**6, n), "new_index": rng.integers(0, 10**6, n),
        "months_number": rng.choice([0, 2, 4], n).astype("int32"),
        "counter_type": rng.choice(["ELEC", "GAZ", "elec", None], n),
    })
    df["consommation_level_2"] = df["consommation_level_2"].astype("Int64")
    df.loc[rng.random(n) < 0.02, "consommation_level_2"] = pd.NA
    df.loc[rng.random(n) < 0.01, "invoice_date"] = "2019-02-30"
    df.loc[rng.random(n) < 0.01, "client_id"] = None
    return df


def _clients(prefix, with_target):
    df = pd.DataFrame({"client_id": [f"{prefix}_Client_{i}" for i in range(400)],
                       "disrict": np.int32(60), "client_catg": np.int32(11),
                       "region": np.int32(101), "creation_date": "01/02/2003"})
    if with_target:
        df["target"] = 0.0
    return df


def test_hot_client_features_match_sql_specification(spark, scratch):
    rng = np.random.default_rng(11)
    folder = scratch + "/data"
    tables = {
        "invoice_train": (_invoices(rng, 30000, 1 / 3, "train"), schemas.INVOICE),
        "invoice_test": (_invoices(rng, 6000, 1 / 3, "test"), schemas.INVOICE),
        "client_train": (_clients("train", True), schemas.CLIENT_TRAIN),
        "client_test": (_clients("test", False), schemas.CLIENT_TEST),
    }
    for name, (pdf, schema) in tables.items():
        spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), schema) \
            .write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], schemas.CLIENT_SCORES).write.parquet(f"{folder}/client_scores.parquet")
    got = features.invoice_features(spark, folder).toPandas()
    expected = duck(folder).execute(features.INVOICE_FEATURES_SQL).df()
    hot = got[got["client_id"] == "train_Client_0"].iloc[0]
    assert hot["invoice_count"] > 9000
    assert_same(got, expected[list(got.columns)])
