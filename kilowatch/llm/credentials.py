"""Secrets in documents, told apart by how widely they are copied.

Patterns give candidates with their places.  Each candidate's value is counted
over the whole corpus by the distinct owners and repositories that hold it: a
value that many owners share is a copied example, and one that stays with a
few owners looks like a live credential.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.storage import row_key, stored

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: A private key through its END line, or without one to the end of its lines of base64; the group holds the body.
KEY_END = r"-{5,}+END [A-Z ]*PRIVATE KEY-----"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----("
    rf"[^-]*+(?:-(?!----)[^-]*+)*+(?={KEY_END})"
    r"|(?:[\\rn\s]++[A-Za-z-]++: [^\\\r\n]*+)*+(?:[^A-Za-z0-9+/=-]{0,16}+[A-Za-z0-9+/=]{20,}+)++"
    r"""(?:[^A-Za-z0-9+/=-]{1,16}+[A-Za-z0-9+/=]++(?=\s*+\z|\x20*+[\r\n"'\\]))?"""
    rf")(?:{KEY_END})?")

#: Kind, pattern, group that holds the value, fewest characters of this group; in the order of a tie.
#: The first three are the base kinds.
PATTERNS = [
    ("assign", ASSIGNED, 2, 6),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
    ("github", r"(gh[pousr]_[A-Za-z0-9]{36,})", 1, 40),
    ("slack", r"(xox[abprs]-[A-Za-z0-9-]{10,})", 1, 15),
    ("jwt", r"(eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+)", 1, 20),
    ("pem", PRIVATE_KEY, 1, 20),
]
BASE_KINDS = 3
EXAMPLE_OWNERS = 5
MASK = "[credential removed]"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it stands in there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(values: Column, block: int = 512) -> Column:
    """For each number of an array, the sum of those before it.

    Sums over blocks keep the work far below the square of the length.
    """
    total = lambda array: F.aggregate(array, F.lit(0), lambda a, b: a + b)
    number = lambda i: F.floor(i / F.lit(block)).cast("int")
    blocks = lambda v: F.transform(F.sequence(F.lit(0), number(F.size(v))), lambda b: total(F.slice(v, b * block + 1, F.lit(block))))
    starts = lambda sums: F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b)))
    return _bound(values, lambda v: _bound(blocks(v), lambda sums: _bound(starts(sums), lambda start: F.transform(
        v, lambda _, i: F.get(start, number(i)) + total(F.slice(v, number(i) * block + 1, i % block))))))


def _matches(text: Column, order: int) -> Column:
    """All matches of one pattern as structs of start, end, order, kind and value.

    Cutting the text at the matches gives the lengths of what lies between
    them, and so their places.  The value of a private key is its body without
    line breaks and the like, so that copies agree however they are wrapped.
    """
    kind, pattern, group, least = PATTERNS[order]
    whole, between = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), F.split(text, pattern)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    if kind == "pem":
        value = F.transform(value, lambda body: F.regexp_replace(body, r"\\[rn]|[^A-Za-z0-9+/=]", ""))
    parts = F.filter(F.transform(F.arrays_zip(between, whole, value), lambda part: F.struct(
        F.length(part["0"]).alias("gap"), F.length(part["1"]).alias("length"), part["2"].alias("value"))), lambda part: part["length"].isNotNull())

    def placed(found: Column, before: Column) -> Column:
        start = lambda part, i: F.get(before, i) + part["gap"]
        return F.transform(found, lambda part, i: F.struct(
            start(part, i).alias("start"), (start(part, i) + part["length"]).alias("end"), F.lit(order).alias("order"),
            F.lit(kind).alias("kind"), part["value"].alias("value")))

    lengths = lambda found: F.transform(found, lambda part: part["gap"] + part["length"])
    every = _bound(parts, lambda found: _bound(running_sums(lengths(found)), lambda before: placed(found, before)))
    return F.filter(every, lambda x: F.length(x["value"]) >= least)


def candidates(text: Column) -> Column:
    """Array of the secrets in ``text`` by start, then kind; empty for null."""
    prefilter = text.rlike("|".join(f"(?:{pattern})" for _, pattern, _, _ in PATTERNS))
    found = F.array_sort(F.concat(*(_matches(text, order) for order in range(len(PATTERNS)))), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["order"] - b["order"]))
    return F.when(prefilter, found).otherwise(F.array().cast(
        "array<struct<start:int,end:int,order:int,kind:string,value:string>>"))


def credentials(documents: DataFrame, owner: Column, repository: Column,
                example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Secrets of each document that has any, with how widely each is shared.

    Returns row (a key made of doc_id and a hash of the text) and secrets, an
    array of start, end (characters, end exclusive), order, kind, value_hash,
    owners, repositories and live.  A secret is live-looking if fewer than
    ``example_owners`` distinct owners hold its value in the whole corpus.
    Null owners and repositories are not counted.
    """
    found = stored(documents.select(row_key().alias("row"), owner.cast("string").alias("owner"),
                                    repository.cast("string").alias("repository"), candidates(F.col("text")).alias("s"))
                   .where(F.size("s") > 0).select("row", "owner", "repository", F.explode("s").alias("s"))
                   .select("row", "owner", "repository", F.sha2("s.value", 256).alias("value_hash"), "s.start", "s.end",
                           "s.order", "s.kind"), "secrets")
    # distinct holders first, so that a value copied everywhere shrinks before it meets in one place
    holders = found.select("value_hash", "owner", "repository").distinct()
    shared = (holders.groupBy("value_hash", "owner").agg(F.count("repository").alias("repositories"))
              .groupBy("value_hash").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories")))
    return (found.drop("owner", "repository").distinct().join(shared, "value_hash").groupBy("row")
            .agg(F.array_sort(F.collect_list(F.struct(
                "start", "order", "end", "kind", "value_hash", "owners", "repositories",
                (F.col("owners") < example_owners).alias("live")))).alias("secrets")))


def mask_live(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """``documents`` with the live-looking secrets of ``credentials`` replaced by a note.

    Overlapping secrets become one note.  n_chars, if present, is updated.  Few
    documents hold any, so only their keys and places are written and joined.
    """
    live = stored(secrets.select("row", F.transform(F.filter("secrets", lambda x: x["live"]), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"))).alias("spans")).where(F.size("spans") > 0), "live-secrets")
    spans = live["spans"]

    def cut(state: Column, secret: Column) -> Column:
        fresh = secret["start"] >= state["at"]
        return F.struct(
            F.when(fresh, F.concat(state["done"], F.substring(documents["text"], state["at"] + 1, secret["start"] - state["at"]),
                                   F.lit(MASK))).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], secret["end"]).alias("at"))

    masked = F.aggregate(spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")), cut,
                         lambda state: F.concat(state["done"], F.substring(documents["text"], state["at"] + 1, F.length(documents["text"]))))
    text = F.when(spans.isNotNull(), masked).otherwise(documents["text"])
    changed = {"text": text}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(spans.isNotNull(), F.length(text).cast(documents.schema["n_chars"].dataType)).otherwise(documents["n_chars"])
    return (documents.join(live, row_key(documents) == live["row"], "left")
            .select(*[changed.get(name, documents[name]).alias(name) for name in documents.columns]))
