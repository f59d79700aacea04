"""Web archives, main text, likelihoods and vectors, with small rows made for the tests."""

import hashlib
from itertools import product
from math import exp, log

import numpy as np
import pytest

from kilowatch.llm.lattice import Lattice, lattice_scores
from kilowatch.llm.main_text import main_text_of, with_main_text
from kilowatch.llm.near_vectors import Hashes, most_apart, near_vectors, with_like_sketches
from kilowatch.llm.warc import read_archive, write_archive
from tests.llm import plain


def test_archive_round_trip_with_rolled_files(spark, scratch):
    long, other = "é<p>" * 400, "<html>\r\n\r\n</html>" * 100
    pages = [(1, "http://a/1", long), (2, None, long), (3, "http://a/b c\n", long), (4, "u", "tiny"), (5, "u", "tiny"),
             (6, "u", None), (7, "u", ""), (8, "u", other), (8, "u", other), (None, "u", other)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    contents = []
    for name in ("one", "two"):
        folder = f"{scratch}/{name}"
        manifest = write_archive(df.repartition(3), folder, shard_bytes=1_500, file_bytes=600).collect()
        assert len(manifest) > 3 and sum(row.records for row in manifest) == len(pages)
        contents.append({row.file: row.file_sha1 for row in manifest})
    assert contents[0] == contents[1]
    got = read_archive(spark, f"{scratch}/one", with_payload=True).collect()
    raw = lambda html: (html or "").encode()
    refers = {1: 3, 2: 3, None: None}
    want = [(i, len(raw(h)), hashlib.sha1(raw(h)).hexdigest(), refers.get(i), None if i in (1, 2) else raw(h)) for i, _, h in pages]
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload) if r.payload else
                    (b"" if r.record_type == "response" else None)) for r in got), key=str) == sorted(want, key=str)
    assert {r.page_id for r in got if r.record_type == "revisit"} == {1, 2}


def test_archive_of_no_pages(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/none")
    assert read_archive(spark, scratch + "/none").count() == 0


STORY = "The river rises in the hills and runs to the sea, and it is fed by many streams on the way there."


@pytest.mark.parametrize(("page", "text"), [
    (f"<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>{STORY}<br><p>It is\n long.</article><footer>(c)</footer>",
     f"A & B\n\n{STORY}\n\nIt is long."),
    (f"<article><p>{STORY}</p><div class='ad'>Buy the best of it</div><section id=comments><p>{STORY}</p></section></article>", STORY),
    (f"<body><div class=menu>Home</div><div>{STORY}</div><form>Name</form><script>var a = '<p>';</script></body>", STORY),
    ("", ""), ("<p", "<p"), ("<script>never closed", ""), ("<article><p>Hi</article>", "Hi"),
])
def test_main_text(page, text):
    assert main_text_of(page) == text


RUSSIAN = "Река начинается высоко в горах и течёт к морю, а по пути в неё впадает множество ручьёв и малых рек. " * 3
CHINESE = "这条河发源于群山之中，一路流向大海，沿途有许多溪流汇入其中。" * 4
MENU = "<div><a href=/a>Home</a> <a href=/b>News</a></div>"


@pytest.mark.parametrize(("page", "text"), [
    *((f"<div class='{name}'><article><p>{STORY}</p></article></div>", STORY)
      for name in ("elementor-widget-container", "no-sidebar", "page has-sidebar", "widget")),
    (f"<article><div class='elementor-widget-text'><p>{STORY}</p></div><div class='share-links'>Tell a friend</div></article>", STORY),
    (f"<div class=has-sidebar><div>{STORY}</div><div id=comments>{STORY * 3}</div></div>", STORY),
    *((f"{MENU}<div><p>{text}</p><p>{text}</p></div>{MENU}", f"{text.strip()}\n\n{text.strip()}") for text in (RUSSIAN, CHINESE)),
])
def test_main_text_under_misleading_names_and_in_other_languages(page, text):
    assert main_text_of(page) == text


ARTICLE = "The river rose again in the night, and the people of the town went to the bridge to see what was left of it. " * 2


@pytest.mark.parametrize("page", [
    "<body><form id='page'><nav>Home</nav><article><p>%s</p></article><form><label>Search for it</label></form></form></body>",
    "<svg-icon></svg-icon><article><p>%s</p></article>", "<button-group></button-group><article><p>%s</p></article>",
    "<svg /><article><p>%s</p></article>", "<svg width='1'/><article><p>%s</p></article><form><p>Leave your name here</p></form>",
    "<svg><text>drawn</text></svg><article><p>%s</p></article>"])
def test_forms_around_pages_and_elements_named_like_hidden_ones(page):
    assert main_text_of(page % ARTICLE) == ARTICLE.strip()


def test_main_text_of_null(spark):
    assert with_main_text(spark.createDataFrame([(None, "old", 1)], "html string, text string, page_id long")).first() == (1, "")


def test_lattice_sums_over_all_segmentations():
    pieces = {"▁": log(0.1), "▁a": log(0.2), "a": log(0.1), "b": log(0.15), "ab": log(0.25), "▁ab": log(0.05)}
    word, total = "▁abab", 0.0
    for cuts in product([False, True], repeat=len(word) - 1):
        parts, at = [], 0
        for i, cut in enumerate([*cuts, True], 1):
            if cut:
                parts.append(word[at:i])
                at = i
        if all(part in pieces for part in parts):
            total += exp(sum(pieces[part] for part in parts))
    assert Lattice(pieces, [log(0.01)] * 256).log_probability("abab") == pytest.approx(log(total))


def test_likelihoods_match_the_plain_word_model(spark):
    import os
    rows = [(i, text, i % 4 == 0) for i, text in enumerate(
        ["the River", "the river the sea", None, "", " \x0b\x1c odd\x0cspace ", "École école", "z" * 3_000, "the sea unseen", "unseen words"])]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        found = lattice_scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), file.read()).collect()
    want = plain.word_model(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert r.base_score == pytest.approx(want[r.doc_id][3]) and r.score < 0


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centre = draw.standard_normal((5, 24))
    vectors = {i: (centre[i % 5] + draw.standard_normal(24) * 0.12).tolist() for i in range(400)}
    vectors |= {400 + i: draw.standard_normal(24).tolist() for i in range(300)}
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] + [1.0] * 23), (904, [None] + [1.0] * 23), (None, vectors[0])]
    got = near_vectors(spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")).collect()
    cosine = lambda a, b: np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b)) >= 0.9
    want = plain.linked({k: np.array(v) for k, v in vectors.items()}, cosine)
    assert len(got) == 706
    links = {r.vec_id: r.n_links for r in got}
    assert sum(links.values()) >= 0.97 * sum(n for _, n in want.values())
    assert all(links[k] <= n for k, (_, n) in want.items())
    assert {r.vec_id: r.component_id for r in got if r.vec_id is not None and r.vec_id < 900} == {k: c for k, (c, _) in want.items()}
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in got if r.vec_id is None or r.vec_id >= 900)


def test_equal_vectors_are_linked_with_each_other_and_all_near_ones(spark):
    draw = np.random.default_rng(3)
    hot, other = draw.standard_normal((2, 16))
    near = hot + 0.02 * draw.standard_normal(16)
    vectors = [near, *[hot] * 700, other, other, -hot]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()}
    assert got == {0: (700, 0, True), **{i: (700, 0, False) for i in range(1, 701)},
                   701: (1, 701, True), 702: (1, 701, False), 703: (0, 703, True)}


def near_threshold(spark, pairs=1_500):
    """Pairs of vectors with cosines from 0.90 to 0.92, vector i with vector i + ``pairs``."""
    draw = np.random.default_rng(8)
    one, other = draw.standard_normal((2, pairs, 48))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = draw.uniform(0.9001, 0.92, (pairs, 1))
    vectors = np.concatenate([one, cosine * one + np.sqrt(1 - cosine ** 2) * other])
    return spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")


def test_vectors_just_above_the_threshold_are_linked(spark):
    assert near_vectors(near_threshold(spark)).where("n_links = 1").count() >= 0.995 * 3_000


def test_only_vectors_with_a_like_one_in_their_bucket_are_compared(spark):
    """Unrelated vectors that share a bucket end at their sketches and are not sent on."""
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((400, 64))
    vectors[1] = vectors[0] + 0.3 * draw.standard_normal(64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert vectors[0] @ vectors[1] >= 0.9
    sketches = Hashes(1, 1, 42).sketches(vectors).tolist()
    entries = spark.createDataFrame([(0, 7, number, sketch) for number, sketch in enumerate(sketches)],
                                    "table int, bucket long, id long, sketch array<long>")
    assert {row.id for row in with_like_sketches(entries, most_apart(0.9)).collect()} == {0, 1}
