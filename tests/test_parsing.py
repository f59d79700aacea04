"""Parsing of statuses and dates: accepted forms and rejected text."""

import datetime as dt

from kilowatch.functions.parsing import parse_dmy_date, parse_iso_date, parse_number

NUMBERS = [("0", 0.0), ("1e2", 100.0), ("A", None), ("1d", None), ("5d", None),
           ("NaN", None), ("Infinity", None), ("", None), (" 1", 1.0), ("0 ", 0.0),
           ("1.0", 1.0), ("1e1", 10.0), (".5", 0.5), ("-2", -2.0), ("+3E-1", 0.3),
           ("2F", None), ("1,5", None), ("١", None), (None, None)]


def test_parse_number(spark):
    df = spark.createDataFrame(NUMBERS, "t string, expected double")
    got = df.select("t", "expected", parse_number("t").alias("v")).collect()
    for r in got:
        assert r["v"] == r["expected"], r


ISO = [("2019-02-28", dt.date(2019, 2, 28)), ("2019-02-29", None), ("2020-02-29", dt.date(2020, 2, 29)),
       ("2019-02-30", None), ("0000-00-00", None), ("15/03/2014", None), ("20170704", None),
       (" 2016-06-01", dt.date(2016, 6, 1)), ("2016-06-01 ", dt.date(2016, 6, 1)),
       ("2019-2-3", None), ("2019-13-01", None), ("2019-04-31", None), (None, None),
       ("0000-01-01", None), ("0001-01-01", dt.date(1, 1, 1)), ("1900-02-29", None), ("2019-02-00", None),
       ("2019-02-1\t", None), ("2019-02-11\n", None), ("2019-02-11T00", None), ("+2019-02-11", None)]


def test_parse_iso_date(spark):
    df = spark.createDataFrame(ISO, "t string, expected date")
    for r in df.select("expected", parse_iso_date("t").alias("v")).collect():
        assert r["v"] == r["expected"], r


DMY = [("31/12/1994", dt.date(1994, 12, 31)), ("1/2/2003", dt.date(2003, 2, 1)),
       ("01/02/2003", dt.date(2003, 2, 1)), ("29/02/2000", dt.date(2000, 2, 29)),
       ("29/02/2001", None), ("31/04/2011", None), ("00/00/0000", None),
       ("2003-05-17", None), (" 1/2/2003", None), (None, None)]


def test_parse_dmy_date(spark):
    df = spark.createDataFrame(DMY, "t string, expected date")
    for r in df.select("expected", parse_dmy_date("t").alias("v")).collect():
        assert r["v"] == r["expected"], r
