"""Small hand-made client, invoice and score tables (made up for the tests).

They cover missing values, a client without invoices, an orphan invoice, an
invoice without a client reference, a non-numeric status and tied meter types.
"""

from kilowatch import schemas

CLIENT_ROWS = [
    ("c1", 60, 11, 101, "31/12/1994", 0.0),
    ("c2", 61, 11, 107, "1/2/2003", 1.0),
    ("c3", 62, 12, 103, "29/02/2000", 0.0),
    ("c4", 63, 12, 111, "15/06/2010", 0.0),
]

INVOICE_ROWS = [
    ("c1", "2020-01-01", 11, 1, "0", 200, 6, 1.0, 0, 0, 0, 0, 99995, 99995, 4, "GAZ"),
    ("c1", "2020-05-01", 11, 1, "1", 200, 8, 1.0, 10, 0, 0, 0, 99995, 5, 4, "ELEC"),
    ("c1", "2020-09-01", 11, 2, "A", 201, 8, 1.0, 20, 0, 0, 0, 0, 20, 0, "GAZ"),
    ("c1", "2021-01-01", 11, 2, "0", 201, 9, 3.0, 40, 30, 20, 10, 20, 120, 4, "ELEC"),
    ("c2", "2018-07-15", 12, 3, "5", 200, 6, 1.0, 50, 0, 0, 0, 100, 150, 2, "GAZ"),
    ("c3", "2019-03-01", 11, 4, "A", 200, 6, 1.0, 0, 0, 0, 0, 7, 7, 4, None),
    ("c3", None, 11, 4, "A", 200, 6, 1.0, 5, None, 0, 0, 7, 12, 4, None),
    ("orphan", "2019-03-01", 11, 5, "0", 200, 6, 1.0, 9, 0, 0, 0, 0, 9, 4, "ELEC"),
    (None, "2019-03-01", 11, 6, "0", 200, 6, 1.0, 9, 0, 0, 0, 0, 9, 4, "ELEC"),
]

SCORE_ROWS = [
    ("s1", 1.0, 0.9), ("s2", 0.0, 0.7), ("s3", 1.0, 0.6), ("s4", 1.0, 0.5),
    ("s5", 0.0, 0.5), ("s6", 0.0, 0.3), ("s7", 0.0, 0.1), ("s8", 0.0, 0.1),
]


def clients(spark, dataset="train"):
    df = spark.createDataFrame(CLIENT_ROWS, schemas.CLIENT_TRAIN)
    return df.selectExpr(f"'{dataset}' AS dataset", "*")


def invoices(spark, dataset="train"):
    df = spark.createDataFrame(INVOICE_ROWS, schemas.INVOICE)
    return df.selectExpr(f"'{dataset}' AS dataset", "*")


def scores(spark):
    return spark.createDataFrame(SCORE_ROWS, schemas.CLIENT_SCORES)
