"""Plain single-process versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from math import log10

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def contamination(documents, items, window=10):
    """{doc_id: (n_words, n_hit, n_items, sha256 of the items)}"""
    phrases = {}
    for item, text in items:
        found = words(text)
        if item is not None and found:
            for at in range(max(len(found) - window + 1, 1)):
                phrases.setdefault(tuple(found[at:at + window]), set()).add(str(item))
    sizes = {len(phrase) for phrase in phrases}
    result = {}
    for doc, text in documents:
        found = words(text)
        hit, matched = set(), set()
        for at in range(len(found)):
            for size in sizes:
                names = phrases.get(tuple(found[at:at + size]), ()) if at + size <= len(found) else ()
                if names:
                    hit.update(range(at, at + size))
                    matched.update(names)
        result[doc] = (len(found), len(hit), len(matched), sha256(",".join(sorted(matched))))
    return result


ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def secrets(text):
    """Base spans of one text as (start, kind number, kind, end)."""
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def similar(documents, threshold=0.8, size=5):
    """{doc_id: (class_id, n_links)} by comparing every pair."""
    sets = {}
    for doc, text in documents:
        found = words(text)
        sets[doc] = {tuple(found[i:i + size]) for i in range(max(len(found) - size + 1, 1))} if found else set()
    return linked(sets, lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= threshold)


def linked(values, alike):
    """{id: (smallest id reachable, number of links)}"""
    ids, links = sorted(values), {key: set() for key in values}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if alike(values[a], values[b]):
                links[a].add(b)
                links[b].add(a)
    result, seen = {}, set()
    for key in ids:
        if key not in seen:
            group, queue = {key}, [key]
            while queue:
                fresh = links[queue.pop()] - group
                group |= fresh
                queue += fresh
            seen |= group
            result |= {member: (key, len(links[member])) for member in group}
    return result


def word_model(documents):
    """{doc_id: (n_tokens, n_known, training tokens, base score)}; documents are (doc_id, text, held_out)."""
    tokens = {doc: [*(text or "").translate(LOWER).encode().split(), None] for doc, text, _ in documents}
    count = Counter(token for doc, _, held_out in documents if not held_out for token in tokens[doc])
    total = count.total()
    return {doc: (len(found), sum(count[t] > 0 for t in found), total,
                  sum(log10((count[t] + 1) / (total + len(count) + 1)) for t in found)) for doc, found in tokens.items()}


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds
