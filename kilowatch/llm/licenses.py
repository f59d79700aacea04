"""Search for licence notices that tolerates small edits.

A notice with at most k edits, cut into k + 1 groups of words, keeps at least
one group intact.  The longest word of every group is therefore a seed: only
around its exact occurrences does a bounded-error match of the whole notice
run, which verifies the edits and gives the span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kilowatch.llm.batches import with_computed
from kilowatch.llm.words import word_bytes

#: Licence names that count wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices by label, found with up to one edit in 20 characters.
NOTICES = {
    "agpl": ["gnu affero general public license"],
    "apache": ["licensed under the apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "cc-by": ["creative commons attribution 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "cc-by-sa": ["licensed under cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "gpl": ["licensed under the gnu general public license version 3"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose"],
    "lgpl": ["gnu lesser general public license"],
    "mit": ["released under the mit license", "permission is hereby granted free of charge to any person obtaining a copy"],
    "mpl": ["subject to the terms of the mozilla public license"],
}

FOUND = ("struct<n_words: bigint, phrases: array<struct<label: string, word: bigint>>, "
         "notices: array<struct<label: string, start: bigint, end: bigint, edits: int, length: int>>>")
FOUND_ARROW = pa.struct({
    "n_words": pa.int64(),
    "phrases": pa.list_(pa.struct({"label": pa.string(), "word": pa.int64()})),
    "notices": pa.list_(pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64(),
                                   "edits": pa.int32(), "length": pa.int32()})),
})


def seeds(notice: str, edits: int) -> list[str]:
    """The longest words of ``edits`` + 1 groups of words, cut so that the shortest seed is longest."""
    parts = notice.split(" ")
    cuts = ([0, *inner, len(parts)] for inner in combinations(range(1, len(parts)), min(edits, len(parts) - 1)))
    options = ([max(parts[a:b], key=len) for a, b in zip(cut, cut[1:])] for cut in cuts)
    return max(options, key=lambda words: min(map(len, words)))


def single_spaced(text: bytes) -> tuple[bytes, np.ndarray]:
    """``text`` with one space for each run of them, and where each byte of the result stood."""
    codes = np.frombuffer(text, dtype=np.uint8)
    stays = codes != 32
    stays[1:] |= codes[:-1] != 32
    return codes[stays].tobytes(), np.flatnonzero(stays)


def character_places(text: str, places: list[int]) -> list[int]:
    """The numbers of the characters of ``text`` that hold these bytes of its UTF-8 form."""
    if not places:
        return []
    begins = (np.frombuffer(text.encode("utf-8"), dtype=np.uint8) & 0xC0) != 0x80
    order = np.unique(np.array(places))
    counted = np.cumsum([np.count_nonzero(begins[a:b]) for a, b in zip([0, *(order[:-1] + 1)], order + 1)]) - 1
    return counted[np.searchsorted(order, places)].tolist()


class _Notice:
    def __init__(self, label: str, notice: str):
        self.label, self.length = label, len(notice)
        self.edits = max(1, len(notice) // 20)
        self.seeds = [word.encode() for word in seeds(notice, self.edits)]
        body = notice.replace(" ", " +").encode()
        self.fuzzy = regex.compile(rb"(?e)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (body, self.edits))

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of the matches around seeds, without overlaps.

        ``text`` has single spaces between words, so a match is never much longer than the notice.
        """
        around = 2 * self.length + 32
        spots = sorted(m.start() for seed in set(self.seeds) for m in re.finditer(re.escape(seed), text))
        windows: list[list[int]] = []
        for spot in spots:
            if windows and spot - around <= windows[-1][1]:
                windows[-1][1] = spot + around
            else:
                windows.append([max(0, spot - around), spot + around])
        for low, high in windows:
            for m in self.fuzzy.finditer(text, low, high):
                yield m.start(), m.end(), sum(m.fuzzy_counts)


def with_license_notices(documents: DataFrame) -> DataFrame:
    """``documents`` with found, the licence names and notices of their text, in its place.

    A struct of n_words; phrases (label, index of the first word from 0) in
    order of place; notices (label, start and end in characters, edits, length
    of the notice).  Null and wordless texts have none of them.
    """

    def prepare():
        exact = re.compile(b"(?<![^ ])(?:" + b"|".join(
            b"(" + phrase.replace(" ", " +").encode() + b")" for phrase in PHRASES) + b")(?![^ ])")
        labels = list(PHRASES.values())
        leading = [phrase.split(" ")[0].encode() for phrase in PHRASES]
        notices = [_Notice(label, notice) for label, texts in NOTICES.items() for notice in texts]
        every_seed = re.compile(b"|".join(sorted({re.escape(s) for n in notices for s in n.seeds})))

        def search(text: str) -> dict:
            data = word_bytes(text)
            phrases, near = [], []
            if any(word in data for word in leading):
                words, at = 0, 0
                for m in exact.finditer(data):
                    words, at = words + len(data[at:m.start()].split()), m.start()
                    phrases.append({"label": labels[m.lastindex - 1], "word": words})
            if every_seed.search(data):
                dense, places = single_spaced(data)
                found = [(*match, notice) for notice in notices for match in notice.find(dense)]
                chars = character_places(text, [places[i] for start, end, _, _ in found for i in (start, end - 1)])
                for (_, _, edits, notice), start, last in zip(found, chars[::2], chars[1::2]):
                    near.append({"label": notice.label, "start": start, "end": last + 1, "edits": edits, "length": notice.length})
            near.sort(key=lambda x: (x["start"], x["end"], x["label"]))
            return {"n_words": len(data.split()), "phrases": phrases, "notices": near}

        return lambda texts: pa.array(map(search, texts), FOUND_ARROW)

    return with_computed(documents, "text", "found", FOUND, prepare)
