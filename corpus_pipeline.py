"""From raw documents to a training mixture, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.
``run`` writes every result to the shared folder and reads it back, so a stage
never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm.contamination import contamination
from kilowatch.llm.credentials import credentials, mask_live
from kilowatch.llm.jobs import mixture
from kilowatch.llm.quality import fit_quality_model, with_quality
from kilowatch.llm.similar_texts import similar_texts
from kilowatch.llm.storage import read_table, row_key, stored, without


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is at least one half; null and empty texts are scored as empty ones."""
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    others = [name for name in docs.columns if name != "text"]
    scored = with_quality(docs.select(F.struct(*others).alias("others"), "text"), model, keep_text=True)
    return scored.where("score >= 0.5").select(*[F.col("text") if name == "text" else F.col("others")[name].alias(name)
                                                  for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of similar texts: the one with the smallest id, or any if none has an id.

    Null and wordless texts are similar to nothing.  Of rows that repeat both id
    and text, one stays.
    """
    number = F.xxhash64("doc_id", "text")
    rows = stored(docs.select(number.alias("number"), row_key().alias("row"), "doc_id")
                  .groupBy("number", "row", "doc_id").agg(F.count(F.lit(1)).alias("copies")), "row-keys")
    classes = similar_texts(docs.select(number.alias("doc_id"), "text")).select(F.col("doc_id").alias("number"), "class_id").distinct()
    first = (rows.join(classes, "number").groupBy("class_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"].alias("first")).select("first"))
    # joined by number, of which each has one row, and not by class, which may hold very many
    judged = stored(rows.join(first, F.col("number") == F.col("first"), "left")
                    .select("row", "copies", F.col("first").isNotNull().alias("first")), "judged-rows")
    repeated = stored(judged.where("first and copies > 1").select("row"), "repeated-rows")
    kept_once = docs.join(repeated, row_key(docs) == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return without(docs, judged.where("not first or copies > 1")).unionByName(kept_once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item, those without text included."""
    return without(docs, contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated").select("row").distinct())


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced by a note."""
    return mask_live(docs, credentials(docs, F.col("source"), F.concat_ws("/", "source", "lang")))


def draw_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares if each document counts ``copies`` times.

    Documents without words have the weight of their category; columns named tokens, weight, probability or
    copies are replaced.
    """
    added = ["tokens", "weight", "probability", "copies"]
    drawn = mixture(docs).where("selected")
    return drawn.select(*[name for name in docs.columns if name not in added], *added)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", draw_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
