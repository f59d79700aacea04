"""Benchmark passages in training documents, by a positional inverted index.

The rarest word of every benchmark window is looked up first, in an index of
its positions that also holds the words around.  Shifted by the word's place in
the window, a position tells where the window may begin; it stays in the
running if most of the window's words are near.  Only documents still in the
running then list the positions of all their words.  A window occurs exactly
where the shifted lists of all its words meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kilowatch.llm.storage import row_key, stored
from kilowatch.llm.words import words

WINDOW = 10
NEAR_SHARE = 0.7
#: Terms looked up in one pass over the documents; more take further passes.
TERMS_AT_ONCE = 250_000


def _blocks(terms: DataFrame) -> list[DataFrame]:
    """``terms`` in parts small enough to be sent to every executor."""
    parts = max(1, -(-terms.count() // TERMS_AT_ONCE))
    return [F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == part)) for part in range(parts)]


def position_index(documents: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings of ``terms`` (distinct term) in ``documents`` (doc_id, row, words).

    A posting has term, row, position from 0, the words up to ``reach`` places
    around, and wanted.  The first position of every document is kept even if
    its term is not asked for (wanted is then null), and bears the document's
    n_words.
    """
    tokens = documents.select("doc_id", "row", "words", F.size("words").alias("n_words"),
                              F.posexplode_outer("words").alias("position", "term"))
    first = F.coalesce("position", F.lit(0)) == 0
    begin = F.greatest(F.col("position") - reach, F.lit(0))
    return reduce(DataFrame.unionByName, (
        tokens.join(part.withColumn("wanted", F.lit(True)), "term", "left")
        .where(F.col("wanted") | (first & F.lit(number == 0)))
        .select("term", "row", "position", "wanted", F.when(first & F.lit(number == 0), F.struct("doc_id", "n_words"))
                .alias("document"), F.when(F.col("wanted"), F.slice("words", begin + 1, 2 * reach + 1)).alias("around"))
        for number, part in enumerate(_blocks(terms))))


def exact_places(documents: DataFrame, places: DataFrame) -> DataFrame:
    """Which of ``places`` (row, phrase_id, phrase, start) hold their phrase in ``documents`` (row, words).

    Every word of a phrase is looked up where it would have to stand; the
    phrase is there if all of them are found.  Returns row, phrase_id, start,
    length and exact, for places where at least one word is.  The lists are
    spread by row and position, so a long document takes many tasks.
    """
    rows = stored(places.select("row").distinct(), "places-rows")
    postings = documents.join(rows, "row", "left_semi").select("row", F.posexplode("words").alias("position", "term"))
    wanted = (places.select("row", "phrase_id", "start", F.size("phrase").alias("length"),
                            F.posexplode("phrase").alias("offset", "term"))
              .withColumn("position", F.col("start") + F.col("offset")))
    return (wanted.join(postings, ["row", "position", "term"], "left_semi")
            .groupBy("row", "phrase_id", "start", "length")
            .agg((F.count("*") == F.col("length")).alias("exact")))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document's text occurs in benchmark items.

    Takes documents (doc_id, text) and benchmark items (item_id, text).  Every
    ``window`` consecutive words of an item are looked for; an item of fewer
    words is looked for as a whole.  Returns one row per document row: doc_id,
    row (its key), n_words, n_hit (words inside any occurrence), n_items (items with an
    occurrence), items_sha256 (of their ids as text, sorted and joined by
    commas), contaminated (n_hit > 0), and n_near_items (items without an
    occurrence of which a window has at least 70% of its words around its
    rarest one).

    Null texts have no words.  Items with a null id or without words are
    ignored; rows of equal id and text get equal results.
    """
    rows = documents.select("doc_id", row_key().alias("row"),
                            words(F.col("text")).alias("words"))
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
             .where("item_id is not null and size(words) > 0"))
    windows = stored(
        items.withColumn("at", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))))
        .select("item_id", F.slice("words", F.col("at"), window).alias("phrase"))
        .withColumn("phrase_id", F.xxhash64("phrase")).distinct(), "benchmark-windows")
    placed = windows.select("phrase_id", "phrase").distinct().select(
        "phrase_id", "phrase", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = stored(placed.select("term").distinct(), "benchmark-terms")
    tokens = rows.select(F.explode("words").alias("term"))
    # stored, so that Spark can divide the windows of a common term
    frequency = stored(reduce(DataFrame.unionByName, (tokens.join(part, "term") for part in _blocks(vocabulary)))
                       .groupBy("term").agg(F.count("*").alias("frequency")), "term-frequency")

    # a term that no document holds has no frequency, and its windows occur nowhere
    rare = stored(placed.join(frequency, "term").groupBy("phrase_id", "phrase")
                  .agg(F.min(F.struct("frequency", "offset", "term")).alias("rarest"))
                  .select("phrase_id", "phrase", "rarest.term", "rarest.offset"), "rare-terms")
    index = stored(position_index(rows, stored(rare.select("term").distinct(), "terms"), window - 1), "positions")
    places = stored(
        index.where("wanted").select("term", "row", "position", "around").join(rare, "term")
        .where(F.size(F.array_intersect("around", "phrase")) >= NEAR_SHARE * F.size(F.array_distinct("phrase")))
        .select("row", "phrase_id", "phrase", (F.col("position") - F.col("offset")).alias("start")).distinct(), "places")
    found = stored(exact_places(rows, places), "matches")

    earlier = W.partitionBy("row").orderBy("start", "length").rowsBetween(W.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    hits = (found.where("exact").select("row", "start", "length").distinct()
            .withColumn("covered", F.coalesce(F.max(end).over(earlier), F.lit(0)))
            .groupBy("row").agg(F.sum(F.greatest(end - F.greatest("start", "covered"), F.lit(0))).alias("n_hit")))
    by_item = (found.select("row", "phrase_id", "exact").distinct().join(windows.select("phrase_id", "item_id"), "phrase_id")
               .groupBy("row", "item_id").agg(F.max("exact").alias("exact")))
    matched = by_item.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.count_if(~F.col("exact")).alias("n_near_items"))
    return (index.where("document is not null")
            .select("document.doc_id", "row", F.col("document.n_words").cast("long").alias("n_words"))
            .join(hits.join(matched, "row", "full"), "row", "left")
            .select("doc_id", "row", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
                    F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"))
            .withColumn("contaminated", F.col("n_hit") > 0))
