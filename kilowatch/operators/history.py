"""The inspection priority of every client over all scoring runs.

The stored history holds changes: each run has a folder with the clients whose
tier became another, or none, in that run.  Merging a run reads the changes of
earlier runs and writes its own folder only, so merging it again, as after a
stop, replaces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch.operators.triage import tier
from kilowatch.session import path_exists

CHANGES = "client_id string, tier string, run int"


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(path)


def merge_run(scores: DataFrame, path: str, run: int) -> None:
    """Store what run number ``run`` changes; ``scores`` has client_id and score.

    Runs are merged in ascending order.  A null or NaN score is no tier.
    """
    earlier = (read_changes(scores.sparkSession, path).where(F.col("run") < run)
               .groupBy("client_id").agg(F.max(F.struct("run", "tier"))["tier"].alias("before")))
    now = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).select("client_id", tier().alias("tier"))
    changed = now.join(earlier, "client_id", "full").where(~F.col("tier").eqNullSafe(F.col("before")))
    changed.select("client_id", "tier").write.mode("overwrite").parquet(f"{path}/run={run}")


def tier_history(changes: DataFrame) -> DataFrame:
    """Each tier of a client with the run that began it and the first run in which it no longer held."""
    until = F.lead("run").over(Window.partitionBy("client_id").orderBy("run"))
    return (changes.select("client_id", "tier", F.col("run").alias("from_run"), until.alias("until_run"))
            .where("tier is not null"))


def tiers_at(history: DataFrame, run: int) -> DataFrame:
    """The tiers that held in run number ``run``."""
    return history.where((F.col("from_run") <= run) & (F.col("until_run").isNull() | (F.col("until_run") > run))) \
        .select("client_id", "tier")
