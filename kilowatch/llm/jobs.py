"""The corpus operators applied to a folder of tables: job(spark, data_dir) -> DataFrame.

The folder holds documents, pages, benchmark, labels and embeddings as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm.contamination import contamination
from kilowatch.llm.credentials import BASE_KINDS, credentials
from kilowatch.llm.infilling import restored, with_middle_cut
from kilowatch.llm.lattice import lattice_scores
from kilowatch.llm.licenses import with_license_notices
from kilowatch.llm.main_text import with_main_text
from kilowatch.llm.mixing import mix
from kilowatch.llm.near_vectors import near_vectors
from kilowatch.llm.quality import fit_quality_model, with_quality
from kilowatch.llm.rules import fit_rules, with_rules
from kilowatch.llm.similar_texts import similar_texts
from kilowatch.llm.storage import new_folder, read_table, row_key
from kilowatch.llm.topics import fit_topics, with_topics
from kilowatch.llm.turns import repaired_conversations
from kilowatch.llm.warc import read_archive, write_archive

PIECES = "piece_bpe_32k.model"


def in_fold(folds: int, fold: int) -> Column:
    """Whether crc32 of doc_id as text leaves this remainder; true for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of two thirds of the ids are learnt from."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels").where(~in_fold(3, 1)))
    return (with_quality(documents.select("doc_id", in_fold(3, 1).alias("held_out"), "text"), model)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive and list the records read back from it."""
    folder = new_folder(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and near-exact licence notices of every document.

    The score is 1 for a document with an exact name, else the share of its
    best notice that is free of edits, and 0 without a notice.
    """
    found = with_license_notices(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    phrases, notices = F.col("found.phrases"), F.col("found.notices")
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["word"]).alias("first_word"), F.array_max(phrases["word"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"), joined(F.concat(phrases["label"], notices["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(
            F.array_max(F.transform(notices, lambda x: 1 - x["edits"] / x["length"])), F.lit(0.0))).alias("score"), "found.notices")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return (with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
            .withColumn("n_chars", F.length("text").cast("long")))


def text_likelihood(spark: SparkSession, data_dir: str, pieces: str | None = None) -> DataFrame:
    """Probability of every document under models learnt from six sevenths of the ids.

    ``pieces`` is a sentencepiece model file; by default the 32k one in the
    folder that TOKENIZER_DIR names.  It is read on the driver only.
    """
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        model = file.read()
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", in_fold(7, 2).alias("held_out"))
    return lattice_scores(documents, model)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document under five-word Jaccard similarity of 0.8."""
    return similar_texts(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight, probability and draw of every document."""
    return mixture(read_table(spark, data_dir, "documents")).drop("text")


def mixture(documents: DataFrame) -> DataFrame:
    """``documents`` with the weights that balance the tokens of sources, languages and topics (see ``mix``)."""
    labelled = with_topics(documents, fit_topics(documents), "mix_topic")
    return mix(labelled, {"source": F.col("source"), "language": F.col("lang"), "topic": F.col("mix_topic")})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that occur in benchmark items."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("row")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, places and sharing of the secrets of every document.

    The source is a document's owner, and source and language its repository.
    """
    documents = read_table(spark, data_dir, "documents")
    secrets = credentials(documents, F.col("source"), F.concat_ws("/", "source", "lang"))
    found = F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType))
    count = lambda order: F.size(F.filter("found", lambda x: x["order"] == order)).cast("long")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    return (documents.select("doc_id", row_key().alias("row")).join(secrets, "row", "left").withColumn("found", found)
            .select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                    F.sha2(listed(F.filter("found", lambda x: x["order"] < BASE_KINDS)), 256).alias("base_sha256"),
                    listed(F.col("found")).alias("spans"),
                    F.size(F.filter("found", lambda x: x["live"])).cast("long").alias("n_live"),
                    F.array_max(F.transform("found", lambda x: x["owners"])).alias("most_owners")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embedding vectors with a cosine of at least 0.9."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a hash of the repaired turns of every conversation."""
    told = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return (repaired_conversations(conversations)
            .withColumn("repaired_sha256", F.sha2(F.concat_ws("\n", told), 256)).drop("turns"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted faults, probability of good quality and verdict for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_rules(documents, fit_rules(documents, read_table(spark, data_dir, "labels"))).select("doc_id", "rules.*")


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and hashes of every document rearranged for filling in its middle."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_middle_cut(documents, F.col("doc_id")).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
