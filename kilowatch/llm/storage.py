"""Reading input tables, and folders for written ones."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.session import shared_dir, stored

__all__ = ["new_folder", "read_table", "row_key", "stored", "without"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A name below the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/kilowatch/corpus/{label}-{uuid4().hex}"


def row_key(documents: DataFrame | None = None) -> Column:
    """Tells document rows apart by doc_id and text; equal rows share results.

    Give ``documents`` where another table in a join has columns of these names.
    """
    doc_id, text = (documents[name] if documents is not None else F.col(name) for name in ("doc_id", "text"))
    return F.concat_ws(":", doc_id.cast("string"), F.xxhash64(text))


def without(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """``documents`` but those whose ``row_key`` is in the column row of ``rows``.

    The keys are written first: Spark then knows their size, and sends few of
    them to where the texts are instead of moving all texts to meet them.
    """
    gone = stored(rows.select("row"), "left-out")
    return documents.join(gone, row_key(documents) == gone["row"], "left_anti")
