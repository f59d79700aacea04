"""Table profiling: shapes, per-column counts, summaries and frequency tables.

Each profile is computed with one aggregation per table over all columns (or
one aggregation over an unpivoted long form), never one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilowatch.operators.triage import summary


def shape(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """Type, non-null and null counts of every column of ``df``."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.col(c)).alias(c) for c in df.columns])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.lit(types[c]).alias("data_type"),
                                 F.col(c).alias("non_null")) for c in df.columns])
    return (counts.select("_n", F.inline(entries))
            .select(F.lit(name).alias("table_name"), "column_name", "data_type",
                    "non_null", (F.col("_n") - F.col("non_null")).alias("nulls")))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def to_long(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to double) into (keys..., name, value) rows."""
    cast = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(keys), list(columns), name, value)


def describe(long_df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """count, mean, std, min, quartiles and max per group of a long table."""
    return summary(long_df, value, keys)


def value_frequencies(long_df: DataFrame, keys: Sequence[str],
                      value: str = "value") -> DataFrame:
    """Rows, share and rank of each non-null value per group (text values)."""
    keys = list(keys)
    counts = (long_df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("rows")))
    by_group = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy(F.col("rows").desc(), F.col(value).asc())
    return counts.select(*keys, value, "rows",
                         (F.col("rows") / F.sum("rows").over(by_group)).alias("share"),
                         F.row_number().over(ordered).cast("int").alias("rank"))
