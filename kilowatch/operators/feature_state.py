"""Client features from states of separate batches of invoices.

A state has two tables.  ``numbers`` holds one row per client: for every
measure its count, mean, sum of squared deviations, extremes and sum.
``values`` counts the invoices of each client by status, meter code, meter,
meter type and consumption, for what needs the single values: distinct counts,
the most frequent type and the low-consumption share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kilowatch.operators.features import (DISTINCT_KINDS, INVOICE_STATS, KEYS, features_from_statistics,
                                          prepared_invoices, value_counts)

#: Statistics of a state that merge by the function of the same name.
PLAIN = {"min": F.min, "max": F.max, "sum": F.sum}


class InvoiceState:
    """State behind the 45 invoice features; equals ``invoice_features`` of all rows."""

    tables = ("numbers", "values")
    stats = [(column, [stat for stat in stats if stat != "nunique"]) for column, stats in INVOICE_STATS]

    def __init__(self, keys: Sequence[str] = KEYS):
        self.keys = list(keys)

    def _measures(self):
        return [(column, stats) for column, stats in self.stats if stats]

    def summarise(self, invoices: DataFrame) -> dict[str, DataFrame]:
        rows = prepared_invoices(invoices)
        found = []
        for column, stats in self._measures():
            value = F.col("status" if column == "counter_statue" else column)
            found += [F.count(value).alias(f"{column}_count"), F.avg(value).alias(f"{column}_mean"),
                      *(PLAIN[stat](value).alias(f"{column}_{stat}") for stat in stats if stat in PLAIN)]
            if "std" in stats:
                found.append((F.var_pop(value) * F.count(value)).alias(f"{column}_squares"))
        numbers = rows.groupBy(*self.keys).agg(
            *found, F.count(F.lit(1)).alias("rows"), F.count("invoice_day").alias("dated"),
            F.count_if(F.col("total_consumption") == 0).alias("zero_rows"),
            F.min("invoice_day").alias("first_day"), F.max("invoice_day").alias("last_day"))
        return {"numbers": numbers, "values": value_counts(rows, self.keys)}

    def merge(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        client, common, found = W.partitionBy(*self.keys), {}, []
        for column, stats in self._measures():
            count, mean = F.col(f"{column}_count"), F.col(f"{column}_mean")
            found += [F.sum(count).alias(f"{column}_count"),
                      F.try_divide(F.sum(count * mean), F.sum(count)).alias(f"{column}_mean"),
                      *(PLAIN[stat](f"{column}_{stat}").alias(f"{column}_{stat}") for stat in stats if stat in PLAIN)]
            if "std" in stats:  # deviations from each part's mean, moved to the common one
                common[f"{column}_common"] = F.try_divide(F.sum(count * mean).over(client), F.sum(count).over(client))
                away = mean - F.col(f"{column}_common")
                found.append(F.sum(F.col(f"{column}_squares") + count * away * away).alias(f"{column}_squares"))
        numbers = tables["numbers"].withColumns(common).groupBy(*self.keys).agg(
            *found, *(F.sum(name).alias(name) for name in ("rows", "dated", "zero_rows")),
            F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        values = tables["values"].groupBy(*self.keys, "kind", "lv", "dv", "sv").agg(F.sum("cnt").alias("cnt"))
        return {"numbers": numbers, "values": values}

    def features(self, tables: dict[str, DataFrame]) -> DataFrame:
        """The 45 features of ``invoice_features``."""
        found = []
        for column, stats in self._measures():
            count = F.col(f"{column}_count")
            shown = {"std": F.when(count > 1, F.sqrt(F.col(f"{column}_squares") / (count - 1))),
                     "sum": F.coalesce(f"{column}_sum", F.lit(0).cast("bigint")) if "sum" in stats else None}
            found += [shown.get(stat, F.col(f"{column}_{stat}")).alias(f"{column}_{stat}") for stat in stats]
        statistics = tables["numbers"].select(
            *self.keys, *found, F.col("dated").alias("invoice_date_count"),
            F.datediff("last_day", "first_day").alias("client_duration_days"),
            F.col("rows").alias("_rows"), F.col("zero_rows").alias("_zero_rows"))
        return features_from_statistics(statistics, tables["values"], self.keys)


class MeterSignalState(InvoiceState):
    """State behind the strongest fraud signals: meters, codes, status and billing span.

    Distinct counts include 0 as a value; the span covers valid dates only.
    """

    stats = [("counter_statue", ["mean"])]
    counted = ("counter_number", "counter_code")

    def __init__(self, keys: Sequence[str] = ("client_id",)):
        super().__init__(keys)

    def summarise(self, invoices: DataFrame) -> dict[str, DataFrame]:
        tables = super().summarise(invoices)
        wanted = [DISTINCT_KINDS[column] for column in self.counted]
        return tables | {"values": tables["values"].where(F.col("kind").isin(wanted))}

    def features(self, tables: dict[str, DataFrame]) -> DataFrame:
        distinct = tables["values"].groupBy(*self.keys).agg(
            *(F.count_if(F.col("kind") == DISTINCT_KINDS[column]).alias(column) for column in self.counted))
        return tables["numbers"].join(distinct, self.keys, "left").select(
            *self.keys, *(F.coalesce(column, F.lit(0)).cast("bigint").alias(f"{column}_nunique") for column in self.counted),
            "counter_statue_mean", F.col("dated").alias("invoice_count"), F.col("first_day").alias("first_invoice_date"),
            F.col("last_day").alias("last_invoice_date"), F.datediff("last_day", "first_day").alias("client_duration_days"))
