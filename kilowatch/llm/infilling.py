"""Documents rearranged so that a model learns to fill in the middle.

A text is cut at the boundaries of its units, which are runs of ASCII letters
and single other characters.  A learned index finds the place of a boundary
from its number: straight lines, each fitted to as many boundaries as it can
predict within a fixed error, give an estimate, and the stored difference
corrects it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: Percentages of documents left as they are, and of the others that begin with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

#: Largest error of a line, so that a correction fits one byte.
ERROR = 120
WINDOW = 2_048
#: Characters indexed together; a longer text is indexed by itself.
GROUP_CHARS = 1 << 21

CUT = "form string, n_units bigint, prefix_chars bigint, middle_chars bigint, output string"


class RankIndex:
    """Where the boundary of each rank lies, as error-bounded lines and corrections."""

    def __init__(self, offsets: np.ndarray):
        starts, slopes, start = [], [], 0
        while start < len(offsets):
            low, high, end = -np.inf, np.inf, start + 1
            while end < len(offsets):
                ranks = np.arange(end, min(end + WINDOW, len(offsets)))
                rise, run = offsets[ranks] - offsets[start], ranks - start
                lows = np.maximum(np.maximum.accumulate((rise - ERROR) / run), low)
                highs = np.minimum(np.minimum.accumulate((rise + ERROR) / run), high)
                fits = int(np.argmax(lows > highs)) if lows[-1] > highs[-1] else len(ranks)
                if fits:
                    low, high, end = lows[fits - 1], highs[fits - 1], end + fits
                if fits < len(ranks):
                    break
            starts.append(start)
            slopes.append((low + high) / 2 if end > start + 1 else 0.0)
            start = end
        self.starts, self.slopes = np.array(starts, dtype=np.int64), np.array(slopes)
        self.bases = offsets[self.starts]
        self.corrections = (offsets - self._predicted(np.arange(len(offsets)))).astype(np.int8)

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.bases[line] + np.rint(self.slopes[line] * (ranks - self.starts[line])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self._predicted(ranks) + self.corrections[ranks]


def boundaries(text: str) -> np.ndarray:
    """Places in ``text`` between its units, both ends included."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    inside = letter[:-1] & letter[1:]
    return np.concatenate([[0], np.flatnonzero(~inside) + 1, [len(codes)] if len(codes) else []]).astype(np.int64)


def _cut(texts: list[str], draws: np.ndarray) -> Iterator[tuple]:
    """(form, units, prefix and middle characters, output) of every text; ``draws`` has four numbers for each."""
    places = [boundaries(text) for text in texts]
    lengths = np.array([len(place) for place in places])
    first = np.concatenate([[0], lengths.cumsum()[:-1]]).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum([len(text) for text in texts])[:-1]]).astype(np.int64)
    index = RankIndex(np.concatenate([place + begin for place, begin in zip(places, begins)]))
    ranks = np.sort(draws[:, :2] % lengths[:, None], axis=1)  # n units have n + 1 boundaries
    cuts = index.offsets(first[:, None] + ranks) - begins[:, None]
    for text, n, (a, b), (_, _, third, fourth) in zip(texts, lengths - 1, cuts.tolist(), draws.tolist()):
        if not text or any(mark in text for mark in MARKS) or third % 100 >= 100 - PLAIN_PERCENT:
            yield PLAIN, n, None, None, text
        elif fourth % 100 < SUFFIX_FIRST_PERCENT:
            yield SUFFIX_FIRST, n, a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"
        else:
            yield PREFIX_FIRST, n, a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"


def _groups(texts: list[str]) -> Iterator[slice]:
    """Slices of ``texts`` of at most GROUP_CHARS characters, or one text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > GROUP_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def with_middle_cut(documents: DataFrame, key: Column) -> DataFrame:
    """``documents`` with form, n_units, prefix_chars, middle_chars and output in place of text.

    Prefix, middle and suffix of a text are cut at two random boundaries and
    put in the order prefix, suffix, middle (psm) or suffix, prefix, middle
    (spm), each after its mark.  Empty texts, texts that hold a mark, and one in
    ten others stay plain; they have no prefix_chars and middle_chars.  All
    random choices follow from a hash of ``key``, so a text is cut alike in
    every run; null keys count as empty ones, and null texts as empty.  Input columns named like
    the new ones are replaced.
    """
    names = [field.name for field in StructType.fromDDL(CUT)]
    others = documents.drop("text", "middle_draws", *names)
    results = [*others.columns, *names]
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)])
    given = documents.select(*others.columns, draws.alias("middle_draws"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(batch.num_columns - 1).to_pylist()]
            draws = batch.column(batch.num_columns - 2).flatten().to_numpy().reshape(-1, 4)
            for part in _groups(texts):
                columns = list(zip(*_cut(texts[part], draws[part])))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(part.start, part.stop - part.start).columns[:-2],
                     *(pa.array(column, pa.string() if i in (0, 4) else pa.int64()) for i, column in enumerate(columns))],
                    names=results)

    return given.mapInArrow(run, StructType([*others.schema, *StructType.fromDDL(CUT)]))


def restored(form: Column, output: Column) -> Column:
    """The text that ``with_middle_cut`` turned into ``output``."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
            .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1])).otherwise(output))
