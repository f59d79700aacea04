"""Stages of the corpus pipeline on small inputs."""

from corpus_pipeline import draw_mixture, drop_near_copies, mask_secrets
from kilowatch.llm.contamination import contamination
from kilowatch.llm.credentials import MASK
from kilowatch.llm.storage import without


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(5, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "A b, c d e f"),
            (None, "only without an id"), (None, "only without an id"), (3, "another text"), (7, None), (8, "")]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(3, "a b c d e f"), (None, "only without an id"), (3, "another text"), (7, None), (8, "")], key=str)


def test_columns_of_any_name_come_through(spark):
    """Stages work with columns of their own, which must not replace those of the documents."""
    own = {"row": "r", "score": "s", "copy_row": "c", "secrets": "x", "spans": "p", "number": "n", "class_id": "k", "cell_0": "z"}
    text = "a few plain words that stand here for a text without anything special in it and come only once"
    rows = [(i, f"{text} {i} " * 3 + "token=abcdef123456" * (i == 1), "en", "web", *own.values()) for i in range(4)]
    docs = spark.createDataFrame(rows + rows[:1], ["doc_id", "text", "lang", "source", *own])
    items = spark.createDataFrame([(1, f"{text} 2")], "item_id long, text string")
    once = drop_near_copies(spark, docs, "")
    clean = without(once, contamination(once, items).where("contaminated"))
    masked = mask_secrets(spark, once, "")
    drawn = draw_mixture(spark, masked, "")
    for kept in (once, masked, drawn):
        assert {tuple(r) for r in kept.select(*own).collect()} == {tuple(own.values())}
    assert once.columns == clean.columns == masked.columns == docs.columns
    assert sorted(r.doc_id for r in once.collect()) == sorted({r.doc_id for r in once.collect()})
    assert [MASK in r.text for r in masked.where("doc_id = 1").collect()] in ([True], [])
