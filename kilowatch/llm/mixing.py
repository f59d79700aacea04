"""Mixing sources, languages and topics to target token shares.

Token counts per combination of categories are raked by iterative
proportional fitting until every dimension has its target shares; documents
are then drawn as often as the resulting weights say, some more than once.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.storage import stored


def token_count(text: Column) -> Column:
    """Words separated by white space; null has none."""
    trimmed = F.trim(F.coalesce(text, F.lit("")))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"\s+"))).cast("long")


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-7, rounds: int = 50) -> dict[str, DataFrame]:
    """A factor for each category, whose products weight ``cells`` to the target shares.

    ``cells`` has a row per combination of categories that occurs, with its
    ``share`` of all tokens.  ``targets`` has for each of its category columns
    the table (column, target) of all categories; the result has the tables
    (column, factor).  Targets of categories that others leave without tokens
    are shared out among the rest, and a dimension whose targets are all 0
    stays as it is.

    Each step fits one dimension to the factors of the others.  It ends when a
    round finds the shares off by less than ``tolerance`` in all.  Targets can
    contradict each other, because of combinations that don't occur: it then
    ends when a round comes no closer by a hundredth, and the last dimension
    has its targets.
    """
    factors = {name: table.withColumn("factor", F.lit(1.0)) for name, table in targets.items()}
    scale, before = dict.fromkeys(targets, 1.0), float("inf")
    for _ in range(rounds):
        off = 0.0
        for name, table in factors.items():
            others = [other for other in factors if other != name]
            joined = reduce(lambda rows, other: rows.join(
                factors[other].select(other, F.col("factor").alias(f"of_{other}")), other), others, cells)
            reached = joined.groupBy(name).agg(
                F.sum(reduce(mul, [F.col(f"of_{other}") for other in others], F.col("share"))).alias("reached"))
            step = stored(table.select(name, "target", "factor").join(reached, name), "raked-shares")
            wanted = F.when(F.col("reached") > 0, F.col("target")).otherwise(0.0)
            total, apart = step.agg(F.sum(wanted), F.sum(F.abs(wanted / scale[name] - F.col("factor") * F.col("reached")))).first()
            off += apart or 0.0
            if total:
                scale[name] = total
                factors[name] = step.select(name, "target", F.when(
                    F.col("reached") > 0, F.col("target") / total / F.col("reached")).otherwise(0.0).alias("factor"))
        if off < tolerance or off > 0.99 * before:
            break
        before = off
    return {name: table.select(name, "factor") for name, table in factors.items()}


def mix(documents: DataFrame, dimensions: dict[str, Column], exponent: float = 0.7,
        keep: float = 0.8, seed: int = 42, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Add each document's sampling weight, probability and how often it is drawn.

    ``dimensions`` names the categories, such as source, language and topic.
    The target shares of a dimension are given in ``targets``, where categories
    left out have none, or else are its categories' token shares to the power
    ``exponent``, normalised, which lifts small categories.  Every category
    counts by itself, however small, and there may be any number of them.

    The probability is ``keep`` times the weight, so that the draws hold about
    ``keep`` of all tokens in the target shares.  Where a category has fewer
    tokens than its target asks for, it exceeds 1 and is the expected number of
    draws: a document with 1.4 is drawn once, and with a chance of 0.4 twice.
    The draw depends on ``seed``, doc_id and text only, so repeated rows share
    their fate.  Null categories count as "(none)"; where a document without
    tokens is the only kind of its category, its weight is 1.

    Adds tokens, mix_<dimension>, weight, probability, copies (the number of
    draws) and selected (whether there is any); columns of these names in
    ``documents`` are replaced.
    """
    labelled = documents.withColumns(
        {"tokens": token_count(F.col("text"))}
        | {f"mix_{name}": F.coalesce(column.cast("string"), F.lit("(none)"))
           for name, column in dimensions.items()})
    names = [f"mix_{name}" for name in dimensions]
    counted = stored(labelled.groupBy(*names).agg(F.sum("tokens").alias("n")).where("n > 0"), "mix-cells")
    total = counted.agg(F.sum("n")).first()[0] or 1
    cells = counted.select(*names, (F.col("n") / F.lit(float(total))).alias("share"))

    wanted = {}
    for name, given in zip(names, dimensions, strict=True):
        target = F.pow(F.sum("share"), F.lit(exponent))
        if targets and given in targets:
            chosen = documents.sparkSession.createDataFrame(
                [(category, float(share)) for category, share in targets[given].items()] or [("", 0.0)],
                "category string, chosen double")
            shares = (cells.select(name).distinct().join(chosen, F.col(name) == F.col("category"), "left")
                      .select(name, F.coalesce("chosen", F.lit(0.0)).alias("target")))
        else:
            shares = cells.groupBy(name).agg(target.alias("target"))
        wanted[name] = stored(shares, "mix-targets")
    # written, so that Spark knows the sizes and sends small tables to where the texts are
    factors = {name: stored(table.toDF("category", f"factor_{i}"), "mix-factors")
               for i, (name, table) in enumerate(rake(cells, wanted).items())}

    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    weighted = labelled.drop("weight", "probability", "copies", "selected")
    product = F.lit(1.0)
    for i, (name, table) in enumerate(factors.items()):
        weighted = weighted.join(table, F.col(name) == table["category"], "left").drop(table["category"])
        product = product * table[f"factor_{i}"]
    return (weighted.withColumn("weight", product).drop(*(table[f"factor_{i}"] for i, table in enumerate(factors.values())))
            .withColumn("probability", F.coalesce(F.lit(keep) * F.col("weight"), F.lit(1.0)))
            .withColumn("weight", F.coalesce("weight", F.lit(1.0)))
            .withColumn("copies", F.floor("probability") + (chance < F.col("probability") % 1).cast("long"))
            .withColumn("selected", F.col("copies") > 0))
