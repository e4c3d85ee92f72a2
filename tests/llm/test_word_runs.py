"""Repeated passages against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from careatlas.llm.word_runs import find_runs, run_summary, word_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length = i - start + period
            part = words[start:start + length]
            smaller = any(part[q:] == part[:-q] for q in range(1, period))
            if i > start and length >= max(6, 4 * period) and not smaller:
                found.add((start, length, period))
            start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_text(rng: random.Random) -> list[int]:
    """Numbers as words, often with a passage that repeats."""
    kinds = rng.choice([1, 2, 3, 9])
    text = [rng.randrange(kinds) for _ in range(rng.randint(0, 40))]
    if text and rng.random() < 0.6:
        at, period = rng.randrange(len(text)), rng.randint(1, 9)
        text[at:at] = (text[at:at + period] * 60)[:rng.randint(1, 60)]
    return text


def test_all_runs_of_many_texts():
    rng = random.Random(3)
    for _ in range(400):
        texts = [made_up_text(rng) for _ in range(rng.randint(0, 5))]
        starts = np.cumsum([0] + [len(t) for t in texts])
        want = [(start + s, n, p) for start, text in zip(starts, texts) for s, n, p in plain_runs(text)]
        got = find_runs(np.array([w for t in texts for w in t], np.int64), np.array([len(t) for t in texts], np.int64))
        assert [tuple(r) for r in got.tolist()] == want


def test_runs_and_collapsed_text(spark):
    texts = [
        None, "", " \n ", "one two three", "a a a a a", "a a a a a a", "so it it it it it it it goes",
        "x " + "over and\tout " * 4 + "over z", "b c b b b b b b c " * 4,
    ]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(None, "a a a a a a", None)], "doc_id long, text string, Runs string")
    rows = {r.doc_id: r for r in word_runs(docs).collect()}
    plain = {i: plain_runs((t or "").encode().split()) for i, t in enumerate(texts)}
    assert {i: [tuple(run) for run in r.runs] for i, r in rows.items() if i is not None} == plain
    assert [rows[i].collapsed for i in (0, 1, 2, 3, 4, 5, 6, 7)] == [
        "", "", "", "one two three", "a a a a a", "a", "so it it goes", "x over and out z"]
    assert rows[None].collapsed == "a"
    assert word_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_with_most_repetitions(spark):
    docs = spark.createDataFrame(
        [(1, "a b a b a b a b c c c c c c c d d d d d d d"), (2, "nothing here")], "doc_id long, text string")
    first, second = run_summary(word_runs(docs)).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 3, 8, 7, 1, 7000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    assert second.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@pytest.mark.parametrize("words", [["a"] * 50_000, [str(i) for i in range(50_000)]])
def test_very_long_text(spark, words):
    (row,) = word_runs(spark.createDataFrame([(" ".join(words),)], "text string")).collect()
    same = len(set(words)) == 1
    assert [tuple(r) for r in row.runs] == ([(0, 50_000, 1)] if same else [])
    assert row.collapsed == ("a" if same else row.text)
