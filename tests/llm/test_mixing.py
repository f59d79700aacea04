"""Raking against a plain version in memory, and topics that language doesn't decide."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kilowatch.llm.mixing import mix, rake
from kilowatch.llm.topics import fit_topics, with_topics


def plainly_raked(cells, targets, rounds):
    """Weights of ``cells``, {categories: share}, after that many rounds over all dimensions."""
    fitted = dict(cells)
    for _ in range(rounds):
        for at, target in enumerate(targets):
            margin = defaultdict(float)
            for categories, share in fitted.items():
                margin[categories[at]] += share
            total = sum(target[category] for category, reached in margin.items() if reached)
            if total:
                fitted = {c: share * target[c[at]] / total / margin[c[at]] if margin[c[at]] else 0.0
                          for c, share in fitted.items()}
    return {c: fitted[c] / share for c, share in cells.items()}


@pytest.mark.parametrize("case", ["all combinations", "some missing", "a target of nothing"])
def test_factors_match_plain_raking(spark, case):
    draw = random.Random(3)
    cells = {(f"s{a}", f"l{b}", f"t{c}"): draw.random() for a in range(5) for b in range(3) for c in range(4)
             if case != "some missing" or (a + b + c) % 5}
    total = sum(cells.values())
    cells = {categories: share / total for categories, share in cells.items()}
    targets = [{name: draw.random() for name in sorted({c[at] for c in cells})} for at in range(3)]
    if case == "a target of nothing":
        targets[0]["s1"] = 0.0
        targets[1] = dict.fromkeys(targets[1], 0.0)
    names = ["source", "language", "topic"]
    found = rake(spark.createDataFrame([(*c, share) for c, share in cells.items()], [*names, "share"]),
                 {name: spark.createDataFrame(list(target.items()), [name, "target"]) for name, target in zip(names, targets)})
    factors = [dict(map(tuple, found[name].collect())) for name in names]
    weights = {c: factors[0][c[0]] * factors[1][c[1]] * factors[2][c[2]] for c in cells}
    assert weights == pytest.approx(plainly_raked(cells, targets, 200), rel=1e-4, abs=1e-9)


def test_targets_that_contradict_each_other_end(spark):
    """Every source has one language, so that its share cannot differ from the language's."""
    rows = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), (F.col("id") % 2).alias("part"))
    targets = {"source": {"0": 0.9, "1": 0.1}, "lang": {"0": 0.3, "1": 0.7}}
    mixed = mix(rows, {"source": F.col("part"), "lang": F.col("part")}, targets=targets)
    share = dict(mixed.groupBy("part").agg(F.sum(F.col("weight") * F.col("tokens")) / 200).collect())
    assert share == pytest.approx({0: 0.3, 1: 0.7})


def test_topics_follow_the_words_and_not_the_language(spark):
    draw = random.Random(5)
    common = {"en": "the of and to in is that".split(), "fr": "le la et de un est que".split()}
    subjects = {"rivers": [f"river{i}" for i in range(40)], "engines": [f"engine{i}" for i in range(40)]}
    rows = [(i, " ".join(draw.choice(common[lang] if draw.random() < 0.5 else subjects[subject]) for _ in range(200)), lang, subject)
            for i, (lang, subject) in enumerate([(lang, subject) for lang in common for subject in subjects] * 50)]
    odd = [(1_000, None, None, "odd"), (1_001, "", "en", "odd"), (1_002, " ., ", None, "odd"), (1_003, "word " * 300_000, None, "long")]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, topic string")
    topics = fit_topics(documents.where("doc_id < 1000"), 2)
    found = with_topics(documents, topics, "found").groupBy("topic", "found").count().collect()
    clear = {row.topic: row.found for row in found if row.topic in subjects and row["count"] >= 95}
    assert sorted(clear) == ["engines", "rivers"] and len(set(clear.values())) == 2
    assert [row["count"] for row in found if row.topic == "odd" and row.found is None] == [3]
    nothing = fit_topics(documents.where("topic = 'odd'"))
    assert {row.found for row in with_topics(documents, nothing, "found").select("found").distinct().collect()} == {None}
