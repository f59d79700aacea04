"""Conversation repair, quality rules and middle cuts against plain versions.

All texts and conversations are made up for the tests.
"""

import hashlib
import random
import re
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatch.llm import jobs
from kilowatch.llm.infilling import RankIndex, boundaries, restored, with_middle_cut
from kilowatch.llm.rules import fit_rules, with_rules
from kilowatch.llm.turns import cheapest_edits, repair, repaired_conversations
from tests.llm import plain

ODD = ["", None, " ", "one", "é" * 7, "a1b", "Zwei  Wörter.", "has <P> a mark", "<", "S>", "line\nline\n\nline", "x" * 100_000,
       "ab, " * 40_000, "\U0001F600 smile  and \x85 \x1c more", "tab\tand\x0bmore\r\n"]


def plain_edits(initials, faults):
    """Cost and first audit of the cheapest edits by trying all, with at most a few insertions."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @lru_cache(maxsize=None)
    def best(i, last, inserts):
        options = [(0, "")] if i == len(initials) and last in ("", "a") else []
        add = lambda cost, letter, rest: options.append((cost + rest[0], letter + rest[1]))
        if i < len(initials):
            add(4, "D", best(i + 1, last, inserts))
            if faults[i] in "-t":
                extra = 3 * (faults[i] == "t")
                for role, state in after[last].items():
                    if role == initials[i]:
                        add(extra, "K", best(i + 1, state, inserts))
                    if role != "s":
                        add(extra + 3, "R", best(i + 1, state, inserts))
        if inserts:
            for role, state in after[last].items():
                if role != "s":
                    add(3, "I", best(i, state, inserts - 1))
        return min(options, default=(10 ** 6, ""))

    return best(0, "", len(initials) + 2)


def test_edits_equal_trying_all():
    draw = random.Random(8)
    for _ in range(1_500):
        n = draw.randrange(1, 9)
        initials = "".join(draw.choice("uuuaaas x") for _ in range(n))
        faults = "".join(draw.choice("----tbd") for _ in range(n))
        assert cheapest_edits(initials, faults) == plain_edits(initials, faults), (initials, faults)


def test_a_long_conversation_is_repaired():
    turns = [(i, "user" if i % 2 == 0 else "assistant", f"turn {i}.") for i in range(2_000) if i % 50 != 7]
    found = repair(turns)
    assert found["cost"] == 3 * 40 and found["gaps"] == 40
    assert [t["role"] for t in found["turns"]] == ["user", "assistant"] * 1_000


def test_conversations_with_odd_rows(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 3, "user", "Hello."), (1, 4, "assistant", "no end"),
            (2, None, None, None), (2, 5, "user", "Hi!"), (None, 1, "assistant", "Alone."), (3, 1, "tool", "Odd role."), (3, 1, "tool", "Odd role.")]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, cost string")
    found = {r.conv_id: r for r in repaired_conversations(table).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (1, 0, 1, 1, 1, 7, "KKDK")
    assert [(t.role, t.text) for t in one.turns] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "no end")]
    assert (found[2].blank, found[2].cost, found[2].audit) == (1, 7, "DKI") and found[2].turns[1].text == ""
    assert found[None].audit == "IK" and found[3].audit == "DD"[:0] + found[3].audit
    assert found[3].duplicate == 1 and found[3].cost == 4 + 4 and found[3].audit == "DD" and found[3].turns == []
    assert repaired_conversations(table.limit(0)).count() == 0
    hashed = {r.conv_id: r.repaired_sha256 for r in jobs.conversation_repairs(table).collect()}
    assert hashed[None] == plain.sha256("user:\nassistant:Alone.") and hashed[3] == plain.sha256("")


def test_index_finds_every_boundary():
    rng = np.random.default_rng(1)
    for steps in (rng.integers(1, 9, 20_000), rng.choice([1, 5_000], 3_000), np.ones(10, int), np.array([], int)):
        offsets = np.concatenate([[0], steps.cumsum()]).astype(np.int64)
        index = RankIndex(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(RankIndex(np.arange(0, 90_000, 3)).starts) == 1


def plain_cut(key, text):
    text = text or ""
    ends = [m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]
    n, places = len(ends), [0, *ends]
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = (places[i] for i in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middle_cuts_equal_plain_ones_and_can_be_undone(spark):
    texts = ODD + ["several words, cut somewhere. " * (i % 5) + "<" * (i % 2) for i in range(80)]
    rows = spark.createDataFrame([(i, text, 1, 2) for i, text in enumerate(texts)], "doc_id long, text string, form int, middle_draws int")
    got = with_middle_cut(rows, F.col("doc_id")).withColumn("again", restored(F.col("form"), F.col("output"))).collect()
    assert {r.doc_id: (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got} == {
        i: plain_cut(i, text) for i, text in enumerate(texts)}
    assert {r.doc_id: r.again for r in got} == {i: text or "" for i, text in enumerate(texts)}
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert with_middle_cut(rows.limit(0), F.col("doc_id")).count() == 0
    assert boundaries("").tolist() == [0] and boundaries("ab1 é").tolist() == [0, 2, 3, 4, 5]


def plain_counts(text):
    found = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
    words = [m[0] for m in found]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def judged(spark):
    """Plain prose with label 1, and prose broken up by symbols with label 0."""
    draw = random.Random(6)
    names = "river stone garden window house paper light school under over".split()
    rows = []
    for i in range(400):
        text = " ".join(draw.choice(names) for _ in range(60))
        rows.append((i, text if i % 3 else re.sub(" ", lambda _: draw.choice(["** ", "$$ ", " "]), text), int(i % 3 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_rules_count_and_tell_unseen_documents(spark, judged):
    labels = judged.select("doc_id", "quality")
    model = fit_rules(judged, labels.where("doc_id < 250").union(spark.createDataFrame([(None, 1), (5_000, 0), (3, 7)], labels.schema)))
    phrase = "these eight words come back again and again"
    texts = [text for text in ODD if text is None or len(text) < 50_000] + [f"{phrase} once {phrase} " + "end " * 5, "a b c d e f g h a b c d e f g h i"]
    extra = spark.createDataFrame([(1_000 + i, text, None) for i, text in enumerate(texts)], judged.schema)
    got = {r.doc_id: r for r in with_rules(judged.union(extra).withColumn("rules", F.lit(1)), model, keep_text=True).collect()}
    for r in got.values():
        found = r.rules
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == plain_counts(r.text)
        assert found.base_failed == (found.n_words < 20 or 100 * found.n_repeat_words > 30 * found.n_words)
        assert found.kept == (not found.base_failed and found.probability >= 0.5)
    unseen = [r for r in got.values() if 250 <= r.doc_id < 1_000]
    assert np.mean([(r.rules.probability >= 0.5) == bool(r.quality) for r in unseen]) > 0.95
    assert with_rules(judged.limit(0), model).count() == 0


def test_rules_without_two_classes(judged):
    good = judged.where("quality = 1")
    assert {r.rules.probability > 0.5 for r in with_rules(good, fit_rules(good, good)).collect()} == {True}
    nothing = fit_rules(judged, judged.limit(0))
    assert {r.rules.probability for r in with_rules(judged, nothing).collect()} == {0.5}
