"""Passages of a text that repeat the same few words at least four times in a row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.common import spare_names, whole_text

MIN_WORDS = 6
MIN_REPEATS = 4

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"

# Words whose texts are searched together; a longer text is searched alone.
_TOGETHER = 500_000


def _name(keys: np.ndarray, places: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct key and the distance to its next place in the same text.

    ``places`` rise. Numbers start at 1. Keys that occur once in a text get 0 there,
    as does the distance at a key's last place in a text.
    """
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    same_key = keys[1:] == keys[:-1]
    again = same_key & (places[1:] < ends[places[:-1]])
    names, steps = np.zeros(len(ends), np.int32), np.zeros(len(ends), np.int32)
    steps[places[:-1][again]] = np.diff(places)[again]
    repeated = np.append(again, False) | np.append(False, again)
    numbers = np.cumsum(np.append(True, ~same_key)) if len(keys) else keys
    names[places[repeated]] = numbers[repeated]
    return names, steps


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start and period.

    ``words`` numbers the words of several texts one after another, ``lengths`` are the texts'
    lengths; starts count from the first word of all. A run is a longest stretch with its
    smallest period, at least MIN_WORDS long and MIN_REPEATS periods.

    A dictionary of basic factors names all stretches of 1, 2, 4, ... words. Where a stretch
    comes again twice at the same distance, of at most twice its length, that distance is
    proposed as a period; the dictionary then tells how far the period reaches.
    """
    ends = np.repeat(np.cumsum(lengths), lengths)
    starts = ends - np.repeat(lengths, lengths)
    factors, proposed, size = [], [], 1
    keys, places = words, np.arange(len(words))
    while len(places):
        names, steps = _name(keys, places, ends)
        factors.append(names)
        at = np.flatnonzero((steps > 0) & (steps <= 2 * size))
        at = at[steps[at + steps[at]] == steps[at]]
        # Places in a row with the same distance lie in the same run.
        first = np.append(True, (np.diff(at) != 1) | (np.diff(steps[at]) != 0)) if len(at) else at.astype(bool)
        proposed.append(np.stack([at[first], steps[at[first]]]))
        places = np.flatnonzero(names)
        places = places[places + 2 * size <= ends[places]]
        places = places[names[places + size] > 0]
        keys = names[places].astype(np.int64) << 32 | names[places + size]
        size *= 2
    if not proposed:
        return np.empty((0, 3), np.int64)

    place, period = np.unique(np.concatenate(proposed, axis=1), axis=1)
    after, before = np.zeros_like(place), np.zeros_like(place)
    for names in reversed(factors):
        size //= 2
        left = place + after
        fits = np.flatnonzero(left + period + size <= ends[place])
        same = fits[(names[left[fits]] > 0) & (names[left[fits]] == names[left[fits] + period[fits]])]
        after[same] += size
        left = place - before - size
        fits = np.flatnonzero(left >= starts[place])
        same = fits[(names[left[fits]] > 0) & (names[left[fits]] == names[left[fits] + period[fits]])]
        before[same] += size
    runs = np.stack([place - before, before + after + period, period], axis=1).astype(np.int64)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has all multiples of its smallest period.
    new = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)) if len(runs) else []
    runs = runs[np.flatnonzero(new)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
    """For each text, given as words, its runs and its words without repetitions."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], np.int64)
    lengths = np.array([len(text) for text in texts], np.int64)
    runs = find_runs(words, lengths)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.cumsum(lengths)
    bounds = np.searchsorted(runs[:, 0], np.append(0, ends))
    for i, text in enumerate(texts):
        here = runs[bounds[i]:bounds[i + 1]]
        begin = ends[i] - lengths[i]
        found = [{"start": s - begin, "length": n, "period": p} for s, n, p in here.tolist()]
        yield found, b" ".join(text if not found else [w for w, k in zip(text, kept[begin:ends[i]].tolist()) if k])


def _together(texts: list[str]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in texts:
        # Splits at ASCII white space alone.
        words = text.encode().split()
        if group and size + len(words) > _TOGETHER:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def word_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists, by start and period, every longest stretch of words that repeats its first
    ``period`` words MIN_REPEATS times or more: first word (from 0), number of words and smallest
    period. ``collapsed`` is the text's words, joined by one space, with each run cut to its first
    period. Words end at ASCII white space. NULL and empty texts have no runs and
    an empty ``collapsed``. Columns of these two names are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    (text,) = spare_names(docs, "whole_text")
    schema = docs.withColumns({"runs": F.lit(None).cast(RUNS), "collapsed": F.lit("")}).schema
    arrow_runs = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for group in _together(batch[text].to_pylist()) for x in _search(group)]
            yield (
                batch.drop_columns([text])
                .append_column("runs", pa.array([runs for runs, _ in found], arrow_runs))
                .append_column("collapsed", pa.array([words.decode() for _, words in found], pa.string()))
            )

    return docs.withColumn(text, whole_text()).mapInArrow(search, schema)


def strongest(runs: str) -> Column:
    """Of a column of runs by start and period, the first with the most repetitions; NULL if there is none."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document of ``word_runs``: how many runs, the strongest one, and digests of
    all runs (``start,length,period`` lines) and of the collapsed text, to compare versions by."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    docs = docs.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), strongest("runs").alias("run"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return docs.select(
        "doc_id", "n_runs", "run.start", "run.length", "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
