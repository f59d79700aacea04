"""Columns that Python computes from texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_computed(rows: DataFrame, source: str, result: str, kind: str,
                  prepare: Callable[[], Callable[[list[str]], pa.Array]], keep: bool = False) -> DataFrame:
    """``rows`` with column ``result`` of type ``kind``, computed from the texts in ``source``.

    ``prepare`` runs once per partition and returns the function that takes a
    list of texts, with empty ones for nulls, to an Arrow array.  An existing
    column ``result`` is replaced.  ``source`` goes unless ``keep`` is set, so
    that long texts are not sent back from Python for nothing.

    A column function would make Spark queue every input row, text included,
    until its result is back; mapping whole batches does not.
    """
    others = rows.drop(source, result)
    given = rows.select(*others.columns, source)
    kept = given if keep else others
    names = [*kept.columns, result]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            texts = [text or "" for text in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names) - 1], compute(texts)], names=names)

    return given.mapInArrow(run, StructType([*kept.schema, *StructType.fromDDL(f"{result} {kind}")]))
