"""Conversations repaired so that user and assistant take turns.

A repaired conversation is empty or alternates user, assistant, ..., assistant,
possibly after a system turn.  The turns are aligned to every length of that
alternation in one Wagner-Fischer table: its columns count what is left of the
alternation, which ends alike at every length.  The cost of a simple repair
bounds how far a cheaper one can stray from the turns, so only a band of the
table is filled (Ukkonen).  Of the cheapest repairs of all lengths, the one with
the alphabetically first list of edits counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\x0b\x0c\r"
FAR = 1 << 40

REPAIR = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "turns array<struct<role: string, text: string>>")
REPAIR_ARROW = pa.struct({
    **{name: pa.int64() for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}, "audit": pa.string(),
    "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))})


def _spare_cost(initials: str, faults: str) -> int:
    """What a simple repair costs beyond the deletions and truncations that none avoids.

    It inserts whatever is missing between the turns that may stay, or deletes them all.
    """
    stay = [(x, f) for x, f in zip(initials, faults) if f in "-t"]
    extra, last = 0, "a"
    for place, (x, _) in enumerate(stay):
        if place == 0 and x == "s":
            continue
        expected = "a" if last == "u" else "u"
        if x != expected:
            extra += INSERT  # before a turn of the other side, or a new role for any other turn
        last = x if x in ("u", "a") else expected
    if last == "u" or (stay and stay[0][0] == "s" and len(stay) == 1):
        extra += 2 * INSERT
    return min(extra, sum(DELETE - TRUNCATED * (f == "t") for _, f in stay))


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits (D, I, K or R) that turn roles with these initials into the alternation.

    ``faults`` has b or d for turns that must go, t for truncated ones, and - for others.
    """
    n = len(initials)
    goes = np.array([f in "bd" for f in faults], dtype=np.int64)
    left = np.append((1 - goes)[::-1].cumsum()[::-1], 0)  # turns that may stay, from each one on
    band = _spare_cost(initials, faults) + 1
    offset = np.arange(-band, band + 1)
    shift = INSERT * np.arange(len(offset))

    # table[i, c]: cost of turning turn i and later ones into the last left[i] + offset[c] roles
    table = np.full((n + 1, len(offset) + 1), FAR)  # the last column stays out of reach
    started = np.full((n + 1, len(offset) + 1), FAR)  # the same with a system turn ahead of them
    table[n, :-1] = np.where(offset >= 0, INSERT * offset, FAR)
    for i in range(n - 1, -1, -1):
        length = left[i] + offset
        stays = 1 - goes[i]
        deleted = DELETE + table[i + 1, stays:][:len(offset)]
        best = deleted
        kept = TRUNCATED * (faults[i] == "t")
        if stays:
            role = np.where(length % 2 == 1, initials[i] == "a", initials[i] == "u")
            best = np.minimum(best, np.where(length > 0, table[i + 1, :-1] + kept + REROLE * ~role, FAR))
        best = np.where(length >= 0, best, FAR)
        table[i, :-1] = np.minimum(np.minimum.accumulate(best - shift) + shift, FAR)
        started[i, :-1] = np.minimum(DELETE + started[i + 1, stays:][:len(offset)], FAR)
        if stays and initials[i] == "s":
            even = (left[i + 1] + offset >= 2) & ((left[i + 1] + offset) % 2 == 0)
            started[i, :-1] = np.minimum(started[i, :-1], np.where(even, table[i + 1, :-1] + kept, FAR))

    whole = left[0] + offset
    plain = np.where((whole >= 0) & (whole % 2 == 0), table[0, :-1], FAR)
    least = int(min(plain.min(), started[0].min()))
    audits = [_trace(table, started, initials, faults, left, band, column, with_system)
              for with_system, costs in ((False, plain), (True, started[0, :-1])) for column in np.flatnonzero(costs == least)]
    return least, min(audits)


def _trace(table, started, initials, faults, left, band, column, ahead) -> str:
    """The alphabetically first cheapest edits from one column of the first row on."""
    edits, i, n = [], 0, len(initials)
    while i < n or left[i] + column - band > 0:
        costs = started if ahead else table
        here = costs[i, column]
        stays = i < n and faults[i] in "-t"
        if i < n and here == DELETE + costs[i + 1, column + stays]:
            edits.append("D")
            i, column = i + 1, column + stays
        elif not ahead and column > 0 and left[i] + column - band > 0 and here == INSERT + table[i, column - 1]:
            edits.append("I")
            column -= 1
        elif ahead:
            edits.append("K")
            i, ahead = i + 1, False
        else:
            edits.append("K" if here == table[i + 1, column] + TRUNCATED * (faults[i] == "t") else "R")
            i += 1
    return "".join(edits)


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given as (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        words = text.rstrip(SPACE)
        faults.append("b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t")
        seen.add((role, text))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = "".join(role[:1] or " " for _, role, _ in turns)
    cost, audit = cheapest_edits(initials, "".join(faults)) if turns else (0, "")
    system = audit.replace("D", "")[:1] == "K" and initials[audit.index("K")] == "s"
    rest, repaired = iter(turns), []
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(rest)
        if edit in "IR":
            role = ("user", "assistant")[(len(repaired) - system) % 2]
        if edit != "D":
            repaired.append({"role": role, "text": text})
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
            "turns": repaired}


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its faults, edits and repaired turns.

    Turns are taken by number, missing numbers first, then by role and text.  A
    missing role or text counts as one space; rows without conv_id are one
    conversation.  The first fault of a turn counts: blank, duplicate (role and
    text seen earlier) or truncated (no end of sentence).  gaps counts missing
    numbers, illegal the neighbours that may not follow each other.  audit has a
    letter per edit: D deletes a turn, I inserts an empty one, K keeps one, R
    changes its role.  Blank and duplicate turns go.
    """
    told = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    conversations = (rows.select("conv_id", F.struct(F.col("turn").cast("bigint").alias("turn"), told("role"), told("text")).alias("t"))
                     .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([repair([tuple(turn.values()) for turn in turns]) for turns in batch.column(1).to_pylist()], REPAIR_ARROW)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.flatten()],
                                             names=["conv_id", *(field.name for field in REPAIR_ARROW)])

    return conversations.mapInArrow(run, StructType([conversations.schema["conv_id"], *StructType.fromDDL(REPAIR)]))
