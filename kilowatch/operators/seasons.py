"""Lasting changes of a client's consumption, seasons removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.measures import total_consumption
from kilowatch.operators.features import KEYS, with_invoice_day
from kilowatch.operators.quantiles import exact_percentiles

LEAST_MONTHS = 3
#: A further segment has to save this many times ln(months) x the variance of the noise.
PENALTY = 3.0

SEGMENTS = "dataset string, client_id string, segment int, first_month date, last_month date, months bigint, level double"


def monthly_rates(invoices: DataFrame) -> DataFrame:
    """Consumption per month billed (x) of each client and month of the invoice date.

    Months without a positive number of billed months are left out.
    """
    rows = with_invoice_day(invoices).select(
        *KEYS, F.trunc("invoice_day", "month").alias("month"), total_consumption().alias("total"), "months_number")
    billed = F.sum("months_number")
    return (rows.where("month is not null and total is not null").groupBy(*KEYS, "month")
            .agg((F.sum("total") / F.when(billed > 0, billed)).alias("x")).where("x is not null"))


def season_factors(rates: DataFrame) -> DataFrame:
    """The median rate of each of the 12 calendar months over the median of all; 1 if either is 0 or unknown."""
    by_month = exact_percentiles(rates.withColumn("calendar_month", F.month("month")), ["calendar_month"], "x", [0.5])
    whole = exact_percentiles(rates, [], "x", [0.5]).select(F.first("p0")).scalar()
    ratio = F.when((F.col("p0") != 0) & (whole != 0), F.col("p0") / whole)
    return (rates.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("calendar_month"))
            .join(by_month, "calendar_month", "left")
            .select("calendar_month", F.coalesce(ratio, F.lit(1.0)).alias("factor")))


def cuts(y: np.ndarray) -> np.ndarray:
    """Where the segments of each row of ``y`` begin, as a row of flags.

    Every row is the series of one client, all of the same length n.  The
    segments, of at least three months, have the least sum of squared
    deviations from their means plus 3 ln(n) v each, v being half the mean
    squared step of the series.  Of equal choices the fewest segments count,
    then the earliest cuts.
    """
    rows, n = y.shape
    begins = np.zeros((rows, n), dtype=bool)
    begins[:, 0] = True
    if n < 2 * LEAST_MONTHS:
        return begins
    noise = (np.diff(y, axis=1) ** 2).mean(axis=1) / 2
    centred = y - y.mean(axis=1, keepdims=True)
    pad = np.zeros((rows, 1))
    sums = np.concatenate([pad, centred.cumsum(axis=1)], axis=1)
    squares = np.concatenate([pad, (centred ** 2).cumsum(axis=1)], axis=1)
    penalty = PENALTY * np.log(n) * noise
    slack = 1e-9 * (squares[:, -1] + penalty)  # smaller differences are rounding

    # from the end backwards: least cost, number of segments and end of the first one from each month on
    cost, number = np.full((rows, n + 1), np.inf), np.zeros((rows, n + 1), dtype=np.int64)
    first_end = np.full((rows, n + 1), n)
    cost[:, n] = 0
    for start in range(n - LEAST_MONTHS, -1, -1):
        ends = np.arange(start + LEAST_MONTHS, n + 1)
        off = (squares[:, ends] - squares[:, [start]] - (sums[:, ends] - sums[:, [start]]) ** 2 / (ends - start))
        total = np.maximum(off, 0) + penalty[:, None] + cost[:, ends]
        close = total <= total.min(axis=1)[:, None] + slack[:, None]
        fewest = np.where(close, number[:, ends], n + 1)
        best = np.argmin(fewest, axis=1)
        at = np.arange(rows)
        cost[:, start], number[:, start], first_end[:, start] = total[at, best], number[at, ends[best]] + 1, ends[best]

    place, at = np.zeros(rows, dtype=np.int64), np.arange(rows)
    flat = noise == 0
    while True:
        place = first_end[at, place]
        open_ = (place < n) & ~flat
        if not open_.any():
            return begins
        begins[at[open_], place[open_]] = True
        place = np.where(open_, place, n)


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lengths = batch["y"].map(len)
        for _, same in batch.groupby(lengths):
            y = np.array(same["y"].tolist(), dtype=float)
            begins = cuts(y)
            months = np.array(same["months"].tolist(), dtype="datetime64[D]").ravel()
            starts = np.flatnonzero(begins.ravel())
            size = np.diff(np.append(starts, y.size))
            client = starts // y.shape[1]
            yield pd.DataFrame({
                "dataset": same["dataset"].to_numpy()[client], "client_id": same["client_id"].to_numpy()[client],
                "segment": begins.cumsum(axis=1).ravel()[starts],
                "first_month": months[starts].astype(object), "last_month": months[starts + size - 1].astype(object),
                "months": size, "level": np.add.reduceat(y.ravel(), starts) / size})


def consumption_breaks(rates: DataFrame, factors: DataFrame) -> DataFrame:
    """The segments of steady consumption of every client, numbered from 1.

    A client's series has one value per calendar month, so it stays short
    however many invoices there are.  Clients with series of equal length are
    cut together.
    """
    y = (rates.withColumn("calendar_month", F.month("month")).join(F.broadcast(factors), "calendar_month")  # 12 rows
         .withColumn("y", F.col("x") / F.col("factor")))
    series = (y.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("month", "y"))).alias("s"))
              .select(*KEYS, F.col("s.month").alias("months"), F.col("s.y").alias("y")))
    return series.mapInPandas(_segments, SEGMENTS)
