"""A quality score learnt from trusted good documents and unlabelled text alone.

A linear model minimises the non-negative unbiased risk of learning from positive and
unlabelled examples. It needs the share of good documents in unlabelled text, which is
estimated from held-back examples. Only bounded samples reach Spark's driver; every
document is scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.llm.common import spare_names, whole_text

# Most examples of each kind that the model is fitted on.
SAMPLE_ROWS = 20_000

# Kinds of UTF-8 bytes. Bytes that are not listed, mostly control characters, are of kind 0.
_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r\x0b\x0c", b".", b",;:",
    b"'\"`-", b"!?", b"()[]{}", b"#$%&*", b"|<>", b"/\\=+~^@_", bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100)),
)
_KIND_OF = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(_KINDS, start=1):
    _KIND_OF[list(_bytes)] = _number

_PAIRS = 256
FEATURES = _PAIRS + 2
_PIECE = 1 << 22


def features(text: str) -> np.ndarray:
    """What the model sees of a text: how often each kind of byte follows another
    (square roots of shares), how many words repeat the word before, and the length.

    An empty text has zeros everywhere.
    """
    data = text.encode()
    pairs = np.zeros(_PAIRS)
    for start in range(0, len(data), _PIECE):
        kinds = _KIND_OF[np.frombuffer(data, np.uint8, min(_PIECE + 1, len(data) - start), start)]
        pairs += np.bincount(kinds[:-1] * np.uint8(16) + kinds[1:], minlength=_PAIRS)
    words = data.split()
    repeats = sum(map(eq, words, words[1:])) / max(len(words) - 1, 1)
    row = np.empty(FEATURES, np.float32)
    row[:_PAIRS] = np.sqrt(pairs / max(pairs.sum(), 1))
    row[_PAIRS:] = np.sqrt(repeats), np.log1p(len(words)) / 10
    return row


def _log_odds(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    weights = weights.astype(rows.dtype)
    return rows @ weights[:-1] + weights[-1]


def _share(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -60, 60)))


def risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, float]:
    """Both parts of the unbiased logistic risk for given log odds: good documents called bad,
    and bad documents called good. The second is estimated and may fall below zero."""
    loss = lambda z: np.logaddexp(0, -z).mean()
    return prior * loss(positive), loss(-unlabelled) - prior * loss(-positive)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.05,
        decay: float = 1e-5) -> np.ndarray:
    """Weights, the constant last, that minimise the non-negative risk.

    A step that finds the risk of bad documents below zero raises it again, since
    a true risk can't be negative: the model has begun to learn single examples.
    """
    weights, first, second = (np.zeros(positive.shape[1] + 1) for _ in range(3))
    for step in range(1, steps + 1):
        p, u = _log_odds(positive, weights), _log_odds(unlabelled, weights)
        called_good = np.append(_share(p) @ positive, _share(p).sum()) / len(p)
        bad_risk = np.append(_share(u) @ unlabelled, _share(u).sum()) / len(u) - prior * called_good
        if risk(p, u, prior)[1] < 0:
            slope = -bad_risk
        else:
            good_risk = called_good - np.append(positive.mean(axis=0), 1)
            slope = prior * good_risk + bad_risk + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents in unlabelled text.

    A model tells half of both kinds apart. Among the other half, above any score lies at
    least the good documents' part of the unlabelled ones, so the smallest ratio of the two
    shares bounds the prior; scores that few examples exceed are held back by an error margin.
    """
    weights = fit(positive[::2], unlabelled[::2], 0.5, steps=500)
    p, u = (np.sort(_log_odds(rows[1::2], weights)) for rows in (positive, unlabelled))
    if not len(p) or not len(u):
        return 0.5
    above_p = 1 - np.arange(len(p)) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    margin = np.sqrt(np.log(20) / 2) * (len(p) ** -0.5 + len(u) ** -0.5)
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


@dataclass(frozen=True)
class QualityModel:
    """``weights`` is None if there was nothing to learn from; every score is then 0.5."""

    weights: np.ndarray | None
    prior: float = 0.5

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.full(len(rows), 0.5) if self.weights is None else _share(_log_odds(rows, self.weights))


def _sample(docs: DataFrame, rows: int) -> np.ndarray:
    """Features of about ``rows`` random documents, and never more."""
    share = rows / max(docs.count(), 1)
    texts = docs.select(whole_text().alias("text"))

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"row": pa.array([features(t).tobytes() for t in batch["text"].to_pylist()], pa.binary())})

    picked = (texts if share >= 1 else texts.sample(share, seed=1)).mapInArrow(rows_of, "row binary").limit(rows)
    found = b"".join(picked.toArrow()["row"].to_pylist())
    return np.frombuffer(found, np.float32).reshape(-1, FEATURES)


def train(docs: DataFrame, good_ids: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from trusted good documents and all of ``docs`` as unlabelled text.

    ``good_ids`` lists, as ``doc_id``, documents known to be good. At most ``sample_rows``
    documents of each kind are used. Ids that no document has and repeated ids count for nothing.
    """
    n_good = good_ids.count()
    known = good_ids if n_good <= sample_rows else good_ids.sample(sample_rows / n_good, seed=1)
    known = F.broadcast(known.select("doc_id").distinct().limit(sample_rows))
    positive = _sample(docs.join(known, "doc_id", "left_semi"), sample_rows)
    unlabelled = _sample(docs, sample_rows)
    if not len(positive) or not len(unlabelled):
        return QualityModel(None)
    prior = estimate_prior(positive, unlabelled)
    return QualityModel(fit(positive, unlabelled, prior), prior)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely each document is good.

    Only the text counts; NULL counts as empty, and an empty text has a score as well. Other
    columns stay as they are; one named ``score`` is replaced.
    """
    docs = docs.drop("score")
    (text,) = spare_names(docs, "whole_text")
    schema = docs.withColumn("score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text]
            scores = np.empty(len(texts))
            for start in range(0, len(texts), 1024):
                rows = np.array([features(t) for t in texts[start:start + 1024].to_pylist()])
                scores[start:start + 1024] = model.score(rows)
            yield batch.drop_columns([text]).append_column("score", pa.array(scores))

    return docs.withColumn(text, whole_text()).mapInArrow(score, schema)
