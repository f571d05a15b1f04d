"""Periodic runs against a plain search for every period (texts are made up for the tests)."""

from __future__ import annotations

import random

import pytest

from adcast.llm import word_runs


def runs_by_period(words, min_words, min_periods):
    """Every maximal stretch for every period, without those that a shorter period explains."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            if end > start and length >= max(min_words, min_periods * period) and not any(
                    part[shorter:] == part[:-shorter] for shorter in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng, size):
    words = []
    while len(words) < size:
        if rng.random() < 0.5:
            unit = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 12))]
            words += (unit * rng.randint(1, 12))[:-1]
        else:
            words += [rng.choice([b"d", b"e", b"f", b"a"]) for _ in range(rng.randint(1, 9))]
    return words[:size]


@pytest.mark.parametrize("min_words,min_periods", [(24, 3), (6, 2)])
def test_runs_equal_a_search_by_period(min_words, min_periods):
    rng = random.Random(4)
    texts = [repetitive(rng, rng.randint(0, 250)) for _ in range(300)]
    assert word_runs.find_runs(texts, min_words, min_periods) == [runs_by_period(t, min_words, min_periods) for t in texts]


def test_long_texts_of_one_word():
    assert word_runs.find_runs([[b"la"] * 200_000, [b"la"] * 23, []]) == [[(0, 200_000, 1)], [], []]


def test_collapsed_text_and_odd_rows(spark):
    stuck = "so it goes " + "on and " * 20 + "off"
    docs = spark.createDataFrame([(1, None, 0), (2, " \n ", 0), (3, stuck, 0), (3, stuck, 0), (None, "one two", 0)],
                                 "doc_id long, text string, runs int")
    rows = sorted(word_runs.mark_runs(docs).collect(), key=lambda r: r["doc_id"] or 0)
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in rows] == [
        (None, 2, [], "one two"), (1, 0, [], ""), (2, 0, [], ""), *[(3, 44, [(3, 40, 2)], "so it goes on and off")] * 2]
    report = {r["doc_id"]: r for r in word_runs.run_report(docs).collect()}
    assert report[3][1:6] == (1, 3, 40, 2, 20_000) and report[1][1:6] == (0, None, None, None, None)
    assert word_runs.run_report(docs.limit(0)).collect() == []
