"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.session import stored


def components(edges: DataFrame) -> DataFrame:
    """For each id in ``edges`` (a, b), the smallest id that it reaches, as (id, component).

    Alternates two steps until nothing changes: every id hangs its larger
    neighbours, then its smaller ones, on the smallest id it knows.  The links
    turn into stars around the smallest ids after a number of rounds that grows
    with the logarithm of the group's size.  Self-links keep an id in the
    result; null ids are ignored.

    The smallest ids are written before they are joined, so that Spark can
    divide the links of an id that very many others hang on.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a is not null and b is not null").distinct(), "links")
    ids = links.select("a").union(links.select("b")).distinct().withColumnRenamed("a", "id")
    current, mark = links.where("a > b"), None
    while True:
        both = current.select("a", "b").union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        least = stored(least, "least")
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        hung = stored(hung, "hung")
        floor = stored(hung.groupBy("a").agg(F.min("b").alias("m")), "least")
        stars = (hung.join(floor, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("m").alias("b")).where("a > b").distinct())
        current = stored(stars, "stars")
        now = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == mark:
            break
        mark = now
    return (ids.join(current.select(F.col("a").alias("id"), F.col("b").alias("component")), "id", "left")
            .withColumn("component", F.coalesce("component", "id")))


def linked_clients(invoices: DataFrame, frauds: DataFrame) -> DataFrame:
    """Groups of at least two clients that share meters, directly or through others.

    Meter 0 is an unknown serial number and links nobody.  Every client of a
    meter is linked to the meter's smallest client only, so a meter with many
    clients adds as many links, not all pairs.  ``frauds`` has the client_id of
    each known fraud once.
    """
    billed = (invoices.where("client_id is not null and counter_number <> 0")
              .select("counter_number", "client_id").distinct())
    first = billed.groupBy("counter_number").agg(F.min("client_id").alias("first"))
    links = billed.join(first, "counter_number").where("client_id > first")
    member = components(links.select(F.col("client_id").alias("a"), F.col("first").alias("b"))).toDF("client_id", "group_id")
    known = frauds.select("client_id", F.lit(1).alias("fraud"))
    sizes = (member.join(known, "client_id", "left").groupBy("group_id")
             .agg(F.count(F.lit(1)).alias("group_clients"), F.count("fraud").alias("group_frauds")))
    return member.join(sizes, "group_id").select("client_id", "group_id", "group_clients", "group_frauds")
