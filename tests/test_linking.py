"""Client groups and reading breaks on small rows made up for the tests."""

from kilowatch.operators.linking import linked_clients
from kilowatch.operators.quality import reading_breaks


def test_clients_linked_through_meters(spark):
    rows = [("b", 7), ("a", 7), ("b", 8), ("c", 8), ("c", 8), ("d", 9), ("e", 0), ("f", 0), (None, 9), ("A", 5), ("x ", 5),
            *((f"m{i}", k) for i in range(40) for k in (100 + i, 101 + i))]
    frauds = spark.createDataFrame([("c",), ("m3",), ("d",)], "client_id string")
    got = {r.client_id: tuple(r)[1:] for r in linked_clients(
        spark.createDataFrame(rows, "client_id string, counter_number long"), frauds).collect()}
    assert got == {"a": ("a", 3, 1), "b": ("a", 3, 1), "c": ("a", 3, 1), "A": ("A", 2, 0), "x ": ("A", 2, 0),
                   **{f"m{i}": ("m0", 40, 1) for i in range(40)}}


def test_reading_breaks_of_one_meter(spark):
    readings = [("2020-01-01", 0, 100), ("2020-03-01", 100, 250), ("2020-05-01", 200, 300), ("2020-07-01", 340, 400),
                ("2020-07-01", 340, 400), ("2020-02-30", 0, 9)]
    rows = [("train", "c", 1, *r) for r in readings] + [("train", "c", 0, "2020-01-01", 0, 1)]
    got = reading_breaks(spark.createDataFrame(
        rows, "dataset string, client_id string, counter_number long, invoice_date string, old_index long, new_index long"))
    assert [(r.invoices, r.rollbacks, r.skips, r.skipped_units) for r in got.collect()] == [(5, 1, 1, 40)]
