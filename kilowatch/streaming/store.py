"""Per-client features kept equal to a full rebuild while rows arrive in batches.

A batch is condensed to a state, a few tables that merge with those of other
batches: sums, extremes, deviations and value counts.  Applying a batch
reads nothing but the batch; features are derived from the merged states when
asked for.  Every sixteenth batch merges the last sixteen states into one, every
256th those merged ones, and so on, so that a reader meets few states and a row
is merged again only a few times.

Nothing that a counted batch wrote is ever changed.  A log entry, written last,
makes a batch count and lets later runs skip it; a batch stopped before that
is done again and replaces its own files.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.session import path_exists

#: How many states are merged into one.
FAN_IN = 16

LOG = "batch string, sequence long"


class State(Protocol):
    """Tables that sum up rows, and how they merge."""

    tables: tuple[str, ...]

    def summarise(self, rows: DataFrame) -> dict[str, DataFrame]:
        """The state of some rows, by table name."""

    def merge(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """One state from the rows of several, put together table by table."""

    def features(self, tables: dict[str, DataFrame]) -> DataFrame:
        """What a merged state says about each client."""


def covering(last: int) -> list[tuple[int, int]]:
    """The fewest states, as (level, last sequence), that hold the batches 1 to ``last``."""
    parts, level = [], 0
    while last:
        parts += [(level, number * FAN_IN ** level) for number in range(last - last % FAN_IN + 1, last + 1)]
        last, level = last // FAN_IN, level + 1
    return parts


class FeatureStore:
    def __init__(self, spark: SparkSession, root: str, state: State):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = state

    @property
    def log_path(self) -> str:
        return f"{self.root}/applied"

    def _applied(self) -> DataFrame:
        reader = self.spark.read.schema(LOG)
        return reader.parquet(self.log_path) if path_exists(self.spark, self.log_path) else \
            self.spark.createDataFrame([], LOG)

    def _path(self, table: str, level: int, sequence: int) -> str:
        return f"{self.root}/{table}/level-{level}/upto-{sequence}"

    def _write(self, tables: dict[str, DataFrame], level: int, sequence: int) -> None:
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(self._path(name, level, sequence))

    def _merged(self, names, parts: list[tuple[int, int]]) -> dict[str, DataFrame]:
        return self.state.merge({name: self.spark.read.parquet(*(self._path(name, *part) for part in parts))
                                 for name in names})

    def seen(self) -> set[str]:
        """The names of the batches applied so far."""
        return {row["batch"] for row in self._applied().select("batch").collect()}

    def apply(self, rows: DataFrame, *batches: int | str) -> None:
        """Take in the raw rows of one new batch, or of several together.

        Nothing happens if the log lists them; it lists all of them or none.
        """
        names = [str(batch) for batch in batches]
        done, seen = self._applied().agg(F.max("sequence"), F.count_if(F.col("batch") == names[0])).first()
        if seen:
            return
        sequence, level = (done or 0) + 1, 0
        tables = self.state.summarise(rows)
        self._write(tables, 0, sequence)
        while sequence % FAN_IN ** (level + 1) == 0:
            last = [(level, sequence - back * FAN_IN ** level) for back in range(FAN_IN)]
            level += 1
            self._write(self._merged(tables, last), level, sequence)
        (self.spark.createDataFrame([(name, sequence) for name in names], LOG).coalesce(1)
         .write.mode("append").parquet(self.log_path))

    def table(self) -> DataFrame:
        """The features of every client over all batches applied so far."""
        last = self._applied().agg(F.max("sequence")).first()[0]
        if last is None:
            raise RuntimeError("no batch has been applied to the feature table yet")
        return self.state.features(self._merged(self.state.tables, covering(last)))
