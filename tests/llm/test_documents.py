"""Operators on documents against plain versions, with odd rows among them.

All texts, credentials included, are made up for the tests.
"""

import random
import time

import pytest
from pyspark.sql import functions as F

from kilowatch.llm import jobs
from kilowatch.llm.contamination import contamination
from kilowatch.llm.credentials import MASK, credentials, mask_live
from kilowatch.llm.licenses import NOTICES, seeds, with_license_notices
from kilowatch.llm.mixing import mix
from kilowatch.llm.quality import _compressor, _dictionary, _features, fit_quality_model, with_quality
from kilowatch.llm.similar_texts import similar_texts
from tests.llm import plain

WORDS = "river stone Ärger école niño the of and house 42 light über window garden paper".split()
KEY = "AKIA" + "QWERTY0123456789"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 120)
    passage = prose(7, 25)
    texts = [base, base, base.replace("the", "The", 1), base + " more", base + " " + prose(2, 60), None, "", " .,! ",
             "one", "one", "two words", "x" * 50_000, "É é ÉCOLE école", f"{prose(3, 30)} {passage}, {prose(4, 30)}",
             f"{passage}\n{passage}", "short item", "a short item here", prose(5, 5_000),
             f'token = "abcdefgh1234" é {KEY} ' + "0123456789abcdef" * 2, "password=abc secret: longenough",
             'API-KEY api_key="zzzzzzzz" token=token=abcdef token=token:abcdef', "Released under the MIT License.",
             "Licensed under CC BY-NC 4.0.", "Released undr the MIT Licence", "gnu  general-public license; Apache license"]
    rows = [(i, text, f"s{i % 3}", None if i % 5 == 0 else "en", "clash", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, row string, weight long")


def texts_of(documents):
    return [(row.doc_id, row.text) for row in documents.collect()]


def test_contamination_matches_plain_search(spark, documents):
    items = [(1, prose(7, 25)), (2, "short item"), (3, None), (None, "one"), (4, "..."), (5, prose(7, 25)), (6, prose(99, 12))]
    found = contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in found} == plain.contamination(
        texts_of(documents), items)
    assert len(found) == documents.count() and all(r.contaminated == (r.n_hit > 0) for r in found)


def test_phrases_with_words_out_of_place_are_near_matches_only(spark):
    phrase = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    swapped = [*phrase[:8], "kappa", "iota"]
    replaced = [*phrase[:2], "lambda", *phrase[3:]]
    texts = [phrase, ["before", *phrase, "after"], swapped, replaced, phrase[:2] + phrase[3:], phrase[1:] + phrase[:1],
             phrase[:3] * 5]  # the last one makes sure that the rarest word is none that other texts lack
    documents = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([("item", " ".join(phrase))], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r.n_near_items) for r in contamination(documents, items).collect()}
    assert found == {0: (10, 0), 1: (10, 0), 2: (0, 1), 3: (0, 1), 4: (0, 1), 5: (0, 1), 6: (0, 0)}


def test_contamination_of_and_by_nothing(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination(documents, nothing).where("contaminated").count() == 0
    assert contamination(documents.limit(0), nothing).count() == 0


def test_secrets_match_plain_search_and_are_told_apart(spark, documents):
    shared = spark.createDataFrame([(100 + i, f"see {KEY}", f"owner{i}", "en", "", 0) for i in range(6)], documents.schema)
    every = documents.unionByName(shared)
    found = credentials(every, F.col("source"), F.col("lang"))
    by_text = every.select("doc_id", jobs.row_key().alias("key")).join(found.withColumnRenamed("row", "key"), "key").collect()
    got = {r.doc_id: [(s.start, s.order, s.kind, s.end) for s in r.secrets if s.order < 3] for r in by_text}
    want = {doc: plain.secrets(text) for doc, text in texts_of(every)}
    assert got == {doc: spans for doc, spans in want.items() if spans}
    live = {s.kind: s.live for r in by_text if r.doc_id == 18 for s in r.secrets}
    assert live == {"assign": True, "access": False, "hex": True}
    masked = {r.doc_id: r.text for r in mask_live(every, found).collect()}
    assert masked[18] == f"{MASK}\" é {KEY} {MASK}" and masked[101] == f"see {KEY}" and masked[5] is None
    assert len(masked) == every.count()


def test_similar_texts_match_all_pairs(spark, documents):
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(documents).collect()}
    assert got == plain.similar(texts_of(documents))


def test_large_groups_of_near_copies_keep_all_links(spark):
    base = prose(11, 200).split()
    rows = [(i, " ".join([*base[:i % 190], f"changed{i}", *base[i % 190 + 1:]])) for i in range(600)]
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain.similar(rows)


def test_similar_texts_of_odd_rows(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "A b, c d e f")]
    got = [tuple(r) for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(None, None, 0, None), (3, 2, 1, False), (3, 2, 1, False), (2, 2, 1, True)], key=str)
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_license_names_and_notices(spark, documents):
    found = {r.doc_id: r.found for r in with_license_notices(documents).collect()}
    assert {doc: f.n_words for doc, f in found.items()} == {doc: len(plain.words(t)) for doc, t in texts_of(documents)}
    assert [(p.label, p.word) for p in found[24].phrases] == [("gpl", 0), ("apache", 4)]
    assert {n.label for n in found[22].notices} == {"cc-by-nc"} and not found[5].notices
    text = dict(texts_of(documents))[21]
    assert [(n.label, text[n.start:n.end], n.edits) for n in found[21].notices] == [("mit", "Released under the MIT License", 0)]


def test_one_edit_in_any_place_leaves_a_seed():
    for notice in (text for texts in NOTICES.values() for text in texts):
        edits = max(1, len(notice) // 20)
        kept = seeds(notice, edits)
        assert len(kept) == min(edits + 1, len(notice.split())) and all(word in notice.split() for word in kept)


def test_quality_of_held_out_documents(spark):
    good = [(i, prose(i, 80), 1) for i in range(300)]
    bad = [(1000 + i, " | ".join(prose(i, 40).upper().split()) + "!!", 0) for i in range(150)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = fit_quality_model(rows.drop("quality"), rows.where("doc_id % 3 > 0").drop("text"))
    scored = with_quality(rows.where("doc_id % 3 = 0"), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in scored) >= 0.95 * len(scored)
    empty = with_quality(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert all(0 <= r[0] <= 1 for r in empty) and empty[0] == empty[1]
    unlearnt = fit_quality_model(rows.drop("quality"), rows.limit(0).drop("text"))
    assert {r.score for r in with_quality(rows.limit(3), unlearnt).collect()} == {0.5}


def test_mixture_reaches_its_targets(spark):
    rows = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.when(F.col("id") % 3 == 0, "big").otherwise(
            F.concat(F.lit("s"), F.col("id") % 5)).alias("source"), F.when(F.col("id") % 7 < 5, "en").alias("lang"))
    targets = {"lang": {"en": 0.5, "(none)": 0.5}}
    mixed = mix(rows, {"source": F.col("source"), "lang": F.col("lang")}, targets=targets)
    share = dict(mixed.groupBy("mix_lang").agg(F.sum(F.col("weight") * F.col("tokens")) / 12_000).collect())
    assert share == pytest.approx({"en": 0.5, "(none)": 0.5}, abs=1e-6)
    drawn = mixed.agg(F.sum(F.col("probability") * F.col("tokens")), F.sum(F.col("copies") * F.col("tokens"))).first()
    assert drawn[0] == pytest.approx(9_600, abs=1) and abs(drawn[1] - 9_600) < 400
    assert mix(rows.limit(0), {"lang": F.col("lang")}).count() == 0


def test_draws_have_the_target_shares_where_tokens_are_scarce(spark):
    rows = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                     F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("lang"))
    mixed = mix(rows, {"lang": F.col("lang")}, targets={"lang": {"rare": 0.4, "common": 0.6}})
    expected, drawn = (dict(mixed.groupBy("mix_lang").agg(F.sum(F.col(name) * F.col("tokens")) / 9_600).collect())
                       for name in ("probability", "copies"))
    assert expected == pytest.approx({"rare": 0.4, "common": 0.6}, abs=1e-6)
    assert drawn == pytest.approx(expected, abs=0.03)
    assert mixed.where("selected != (copies > 0)").count() == 0 and mixed.count() == 4_000


def test_every_small_source_has_its_own_target(spark):
    rows = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 300 < 100, "a b c d e f g").otherwise("a").alias("text"),
        F.concat(F.lit("s"), F.col("id") % 300).alias("source"), F.when(F.col("id") % 7 < 5, "en").alias("lang"))
    dimensions = {"source": F.col("source"), "lang": F.col("lang")}
    targets = {f"s{i}": (i + 1) / 45_150 for i in range(300)}
    for given in (None, {"source": targets}):
        mixed = mix(rows, dimensions, exponent=0.0, targets=given)
        total = mixed.agg(F.sum("tokens")).first()[0]
        share = dict(mixed.groupBy("mix_source").agg(F.sum(F.col("weight") * F.col("tokens")) / total).collect())
        assert share == pytest.approx(targets if given else dict.fromkeys(targets, 1 / 300), abs=1e-7)


def test_private_keys_are_told_apart_by_their_bodies(spark):
    # all keys are made up for the test
    body = lambda seed: ["".join(random.Random(f"{seed} {i}").choices("ABCDEFabcdef0123456789+/", k=64 if i < 5 else 30)) for i in range(6)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    pem = lambda seed, line="\n": line.join([begin, *body(seed), end])
    headed = "\n".join([begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", *body("headed")])
    texts = [f"own {pem(i)} after" for i in range(6)] + [f"shared {pem('s', line)} after" for line in ("\n", "\r\n", "\\n", "\n  ", " ")]
    texts += ["cut " + "\n".join([begin, *body("cut")]) + "\nand more text", f"{headed}\n{end} after", f"{headed}\nand more text",
              f"Look for {begin} in your files", f"two {pem('a')} and {pem('b')}"]
    rows = spark.createDataFrame([(i, text, f"owner{i}") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    masked = {r.doc_id: r.text for r in mask_live(rows, credentials(rows, F.col("source"), F.col("source"))).collect()}
    assert [masked[i] for i in range(6)] == [f"own {MASK} after"] * 6
    assert [masked[i] for i in range(6, 11)] == texts[6:11]
    assert [masked[i] for i in range(11, 16)] == [
        f"cut {MASK}\nand more text", f"{MASK} after", f"{MASK}\nand more text", texts[14], f"two {MASK} and {MASK}"]


def test_edited_notice_before_an_exact_one_is_reported(spark):
    text = "Released under the MIT Licence, and again released under the MIT License."
    found = with_license_notices(spark.createDataFrame([(text,)], "text string")).first().found
    assert [(text[n.start:n.end], n.edits) for n in found.notices] == [
        ("Released under the MIT Licence", 1), ("released under the MIT License", 0)]


def test_dictionaries_tell_on_all_of_a_long_text():
    good = [prose(seed, 300) for seed in range(200)]
    by_good, by_bad = (_compressor(_dictionary([text.encode() for text in texts]))
                       for texts in (good, [text.upper() for text in good]))
    text = prose(1_000, 300_000)
    short, long = _features([text[:30_000], text], by_good, by_bad)[:, 1]
    assert short > 0.01 and long > 0.8 * short


def test_notice_with_any_space_between_its_words(spark):
    gaps = [" ", "\n" * 60, " .- " * 500]
    texts = [f"Übrigens{gap}gnu{gap}lesser{gap}genral public license{gap}é" for gap in gaps]
    found = with_license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        (notice,) = [n for n in row.found.notices if n.label == "lgpl"]
        assert (notice.start, notice.end, notice.edits) == (text.index("gnu"), text.index("license") + 7, 1)


def test_many_secrets_in_one_text(spark):
    """Checksum lists hold very many hashes; the time must not grow with their square."""
    lines = [f"file{i} {i:032x}" for i in range(100_000)]
    rows = spark.createDataFrame([(1, "\n".join(lines), "s")], "doc_id long, text string, source string")
    begun = time.monotonic()
    (found,) = credentials(rows, F.col("source"), F.col("source")).select(
        F.size("secrets").alias("n"), F.element_at("secrets", -1)["end"].alias("end")).collect()
    assert (found.n, found.end) == (len(lines), len("\n".join(lines))) and time.monotonic() - begun < 60
