"""Search for short license notices, tolerant of small edits.

Each notice phrase is cut into one piece more than the edits allowed, so any
text within that many edits holds at least one piece unchanged.  Exact search
for the pieces finds candidates; fuzzy matching then verifies the whole phrase
around each and reports its span.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import map_texts, table, text_bytes

#: Phrases that count only word for word, and their labels.
EXACT = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Phrases that may have edits, and their labels.  Words in capitals name the license or its version and may not.
FUZZY = {
    "under the MIT license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "spdx license identifier MIT": "mit",
    "APACHE license version 2": "apache-2",
    "licensed under the APACHE license": "apache",
    "spdx license identifier APACHE 2": "apache-2",
    "creative commons attribution NONCOMMERCIAL": "cc-by-nc",
    "creative commons attribution SHAREALIKE": "cc-by-sa",
    "creative commons ATTRIBUTION 4 0": "cc-by",
    "spdx license identifier CC BY 4": "cc-by",
    "spdx license identifier CC BY SA": "cc-by-sa",
    "spdx license identifier CC BY NC": "cc-by-nc",
    "spdx license identifier CC0": "cc0",
    "GNU GENERAL public license": "gpl",
    "spdx license identifier GPL": "gpl",
    "GNU LESSER general public license": "lgpl",
    "spdx license identifier LGPL": "lgpl",
    "GNU AFFERO general public license": "agpl",
    "spdx license identifier AGPL": "agpl",
    "MOZILLA public license": "mpl",
    "under the MPL license": "mpl",
    "spdx license identifier MPL": "mpl",
    "ECLIPSE public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "under the BSD license": "bsd",
    "spdx license identifier BSD": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "spdx license identifier ISC": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}
#: One edit is allowed for so many characters of a phrase.
CHARS_PER_EDIT = 10
#: Windows of text, each little longer than a phrase, whose matches a search remembers.
KNOWN_WINDOWS = 50_000
#: Word characters are digits, letters and all beyond ASCII; A-Z are lower-cased, all else separates words.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SPANS = "array<struct<label:string,first_word:long,n_words:long,edits:int,score:double>>"


def without_general(places: set[tuple]) -> set[tuple]:
    """``places`` without those inside which a version of the same license begins: apache goes where apache-2 stands."""
    versions: dict[str, list[int]] = {}
    for label, at, *_ in sorted(places, key=lambda x: x[1]):
        if "-" in label:
            versions.setdefault(label.partition("-")[0], []).append(at)

    def versioned(label: str, at: int, size: int) -> bool:
        starts = versions.get(label, [])
        return bisect_left(starts, at) < bisect_left(starts, at + size)
    return {p for p in places if not versioned(*p[:3])}


class NoticeSearch:
    """Finds all notices in a text; ``spans`` are (label, first word, words, edits, score)."""

    def __init__(self, exact: dict[str, str] = EXACT, fuzzy: dict[str, str] = FUZZY):
        self.exact = [(f" {p} ".encode(), label) for p, label in exact.items()]
        self.fuzzy, seeds = [], {}
        for written, label in fuzzy.items():
            names = {w.lower().encode() for w in written.split() if w != w.lower() or w.isdigit()}
            phrase = written.lower()
            edits = len(phrase) // CHARS_PER_EDIT
            cuts = [round(k * len(phrase) / (edits + 1)) for k in range(edits + 2)]
            pattern = regex.compile(rb"(?<= )(?:%s){e<=%d}(?= )" % (phrase.encode(), edits), regex.BESTMATCH)
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(phrase[a:b].encode(), []).append((len(self.fuzzy), a))
            self.fuzzy.append((phrase.encode(), label, edits, pattern, names))
        self.seeds = seeds
        self.seen: dict[tuple[int, bytes], list[tuple[int, int, int]]] = {}

    def exact_places(self, words: bytes) -> list[tuple[str, int, int]]:
        """(label, place, length) of all exact phrases in ``words``, which has one space around each word."""
        found = []
        for phrase, label in self.exact:
            at = words.find(phrase)
            while at >= 0:
                found.append((label, at + 1, len(phrase) - 2))
                at = words.find(phrase, at + 1)
        return found

    def fuzzy_places(self, words: bytes) -> list[tuple[str, int, int, int, float]]:
        """(label, place, length, edits, score) of phrases with at most the edits allowed."""
        windows: dict[int, list[tuple[int, int]]] = {}
        for seed, owners in self.seeds.items():
            at = words.find(seed)
            while at >= 0:
                for k, inside in owners:
                    phrase, _, edits, *_ = self.fuzzy[k]
                    begin = max(0, at - inside - edits - 1)
                    windows.setdefault(k, []).append((begin, at - inside + len(phrase) + edits + 1))
                at = words.find(seed, at + 1)
        found = {}
        for k, places in windows.items():
            phrase, label, *_ = self.fuzzy[k]
            for begin, end in sorted(set(places)):
                for start, size, edits in self._verified(k, words[begin:end]):
                    place = begin + start
                    now = (label, place, size, edits, 1 - edits / len(phrase))
                    found[k, place] = min(found.get((k, place), now), now, key=lambda x: (x[3], x[2]))
        return list(found.values())

    def _verified(self, k: int, window: bytes) -> list[tuple[int, int, int]]:
        """(place, length, edits) of phrase ``k`` in a window; notices repeat, so windows seen before are remembered."""
        if (k, window) not in self.seen:
            if len(self.seen) >= KNOWN_WINDOWS:
                self.seen.clear()
            *_, pattern, names = self.fuzzy[k]
            self.seen[k, window] = [
                (m.start() + len(m.group()) - len(m.group().lstrip()), len(m.group().strip()), sum(m.fuzzy_counts))
                for m in pattern.finditer(window) if names.issubset(m.group().split())]
        return self.seen[k, window]

    def scan(self, text: bytes) -> dict:
        """Word and notice counts of a text, and the spans of its notices by first word."""
        parts = text.translate(_TO_WORDS).split()
        words = b" " + b" ".join(parts) + b" "
        exact = self.exact_places(words)
        places = without_general({(label, at, size, 0, 1.0) for label, at, size in exact} | set(self.fuzzy_places(words)))
        spaces = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32) if places else np.empty(0)
        word_of = lambda at: int(np.searchsorted(spaces, at)) - 1
        starts = [word_of(at) for _, at, _ in exact]
        spans = sorted((label, word_of(at), word_of(at + size) - word_of(at) + 1, edits, score)
                       for label, at, size, edits, score in places)
        return {"n_words": len(parts), "n_base": len(exact), "first_word": min(starts, default=None),
                "last_word": max(starts, default=None), "base_labels": ",".join(sorted({x[0] for x in exact})),
                "labels": ",".join(sorted({x[0] for x in spans})), "score": max((x[4] for x in spans), default=0.0),
                "spans": [dict(zip(("label", "first_word", "n_words", "edits", "score"), x)) for x in spans]}


SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          f"labels string, score double, spans {SPANS}")


def scan_notices(docs: DataFrame, exact: dict[str, str] = EXACT, fuzzy: dict[str, str] = FUZZY) -> DataFrame:
    """License notices in every row's text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases that stand there word for word; ``labels``, ``score`` (the best
    share of unedited characters) and ``spans`` of the edited ones too.  Words
    count from 0.  Null and empty texts have no words, empty labels and score 0.
    """
    span = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                               ("edits", pa.int32()), ("score", pa.float64())]))
    whole, text = pa.int64(), pa.string()
    fields = [("n_words", whole), ("n_base", whole), ("first_word", whole), ("last_word", whole), ("base_labels", text),
              ("labels", text), ("score", pa.float64()), ("spans", span)]

    def make():
        search = NoticeSearch(exact, fuzzy)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [search.scan(t) for t in text_bytes(batch["text"])]
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([x[n] for x in found], kind) for n, kind in fields)],
                ["doc_id", *(n for n, _ in fields)])
        return work
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(texts, SCHEMA, make)


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License notices of all documents."""
    return scan_notices(table(spark, tables, "documents"))
