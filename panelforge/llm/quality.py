"""Text quality without hand-made labels.

Several overlapping rules vote ``junk``, ``fine`` or nothing on every text.  Expectation
maximisation finds how often each rule gives each vote on junk and on fine texts, from nothing but
the numbers of texts with each combination of votes.  The resulting posterior labels train a linear
scorer on hashed byte trigrams, which then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.arrow_text import text_slices
from panelforge.llm.text_signals import text_bytes, text_signals

#: signal, from where on a text looks like junk, up to where it looks fine; between them a rule abstains.
RULES = (("marks", 0.03, 0.01), ("upper", 0.5, 0.2), ("bangs", 0.3, 0.05), ("repeats", 0.2, 0.05))
#: The same for signals that are low in junk.
LOW_RULES = (("distinct", 0.2, 0.5),)
#: A rule that is fit for use calls junk at most this share of fine texts.
FALSE_ALARMS = 0.001
#: Hashed features; the last one holds the share of words that repeat the word before.
FEATURES = 1024
#: About so many texts train the scorer, whatever the size of the table.
TRAINING_TEXTS = 4_000


def votes(texts: pa.Array) -> np.ndarray:
    """A column per rule: 1 junk, 0 fine, 2 no vote; rules say nothing of texts under five words."""
    s = text_signals(texts)
    rows = [np.where(s[n] >= junk, 1, np.where(s[n] <= fine, 0, 2)) for n, junk, fine in RULES]
    rows += [np.where(s[n] <= junk, 1, np.where(s[n] >= fine, 0, 2)) for n, junk, fine in LOW_RULES]
    return np.where(s["words"] >= 5, np.stack(rows), 2).T


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of junk for each pattern of votes, and ``rates[class, rule, vote]`` (class 1 is junk).

    Starts from the guess that a text with any junk vote is junk.  Without the bound on false alarms, a kind of
    junk that only one rule sees would pass for fine texts on which that rule errs.
    """
    seen = np.stack([patterns == v for v in range(3)], axis=2).astype(float)
    junk = np.where((patterns == 1).any(axis=1), 0.9, 0.1)
    for _ in range(rounds):
        both = np.stack([1 - junk, junk]) * counts
        prior = (both.sum(1) + 1) / (counts.sum() + 2)
        rates = (np.einsum("cp,prv->crv", both, seen) + 0.1) / (both.sum(1)[:, None, None] + 0.3)
        rates[0, :, 1] = np.minimum(rates[0, :, 1], FALSE_ALARMS)
        log = np.log(prior)[:, None] + np.einsum("crv,prv->cp", np.log(rates), seen)
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
        if np.abs(new - junk).max(initial=0) < 1e-9:
            break
        junk = new
    return junk, rates


def features(texts: pa.Array) -> np.ndarray:
    """Square roots of the frequencies of hashed byte trigrams, and the share of repeated words."""
    data, bounds = text_bytes(texts)
    n, d = len(texts), FEATURES - 1
    x = np.zeros((n, FEATURES), np.float32)
    for a in range(0, n, 64):  # texts whose counts stay in the cache
        b = min(a + 64, n)
        part = data[bounds[a]:bounds[b]].astype(np.uint32)
        owner = np.repeat(np.arange(b - a), np.diff(bounds[a:b + 1]))
        if len(part) > 2:
            h = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D))
            h = (h ^ (h >> np.uint32(15))) % np.uint32(d)
            x[a:b, :d] = np.bincount(owner[:-2] * d + h, minlength=(b - a) * d).reshape(-1, d)
    x[:, :d] = np.sqrt(x[:, :d] / np.maximum(np.diff(bounds), 1)[:, None].astype(np.float32))
    x[:, d] = text_signals(texts)["repeats"]
    return x


@dataclass
class QualityModel:
    """Weights of the linear scorer and what was learned about the rules."""

    weights: np.ndarray
    bias: float
    rates: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is fine."""
        return 1 / (1 + np.exp(np.clip(features(texts) @ self.weights + self.bias, -50, 50)))


def _linear(x: np.ndarray, junk: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, both classes weighing the same, by gradient steps with momentum."""
    share = np.clip([1 - junk.mean(), junk.mean()], 1e-3, None)
    cost = ((junk / share[1] + (1 - junk) / share[0]) / (2 * len(x))).astype(np.float32)
    junk, mean = junk.astype(np.float32), x.mean(0)
    centred = x - mean
    rate = np.float32(2 / max(float(cost @ (centred**2).sum(1)), 1e-6))
    w, dw, b, db = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), np.float32(0), np.float32(0)
    for _ in range(steps):
        miss = cost * (1 / (1 + np.exp(-np.clip(centred @ w + b, -50, 50))) - junk)
        dw, db = np.float32(0.9) * dw + miss @ centred + np.float32(1e-5) * w, np.float32(0.9) * db + miss.sum()
        w, b = w - rate * dw, b - db
    return w, float(b - mean @ w)


def fit_quality(docs: DataFrame, text_col: str = "text") -> QualityModel | None:
    """Learn rule accuracies from all texts and the scorer from about ``TRAINING_TEXTS`` of them.

    Returns None for a table without rows.
    """
    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, texts in text_slices(b.column(0), 4 << 20):
                found, n = np.unique(votes(texts), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.int64())), pa.array(n)], ["votes", "n"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, texts in text_slices(b.column(0), 4 << 20):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(votes(texts).tolist(), pa.list_(pa.int64())), pa.array([x.tobytes() for x in features(texts)])],
                    ["votes", "x"])

    texts = docs.select(F.col(text_col).alias("__text"))
    # At most three votes to the number of rules: a small table at any size of input.
    table = texts.mapInArrow(patterns, "votes array<long>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    if not table:
        return None
    table.sort()
    junk, rates = posteriors(np.array([r.votes for r in table]), np.array([r.n for r in table], float))
    label = {tuple(r.votes): p for r, p in zip(table, junk.tolist(), strict=True)}
    share = TRAINING_TEXTS / sum(r.n for r in table)
    drawn = texts.where(F.pmod(F.xxhash64("__text"), F.lit(1 << 30)) < int(min(1, share) * (1 << 30)))
    # Copies of a drawn text count once, however many there are.
    rows = sorted(drawn.mapInArrow(sample, "votes array<long>, x binary").distinct().collect())
    if not rows:
        return QualityModel(np.zeros(FEATURES, np.float32), -50.0, rates)
    x = np.stack([np.frombuffer(r.x, np.float32) for r in rows])
    return QualityModel(*_linear(x, np.array([label[tuple(r.votes)] for r in rows])), rates)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.15,
                  model: QualityModel | None = None, keep=()) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, the columns named in ``keep``, ``score`` (0 to 1, high is fine) and
    ``kept`` (``score >= least``).

    Without a ``model`` one is fitted on ``docs``.  Null texts and those without a word score 0 and are not
    kept.  Repeated rows give repeated results and train the scorer as one; other columns are ignored whatever their
    names; an empty table gives an empty result.
    """
    model = model or fit_quality(docs, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, texts in text_slices(b.column(0), 4 << 20):
                score = np.where(text_signals(texts)["words"] > 0, model.score(texts), 0.0).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(first, len(texts)) for c in b.columns[1:]], pa.array(score), pa.array(score >= least)],
                    [f"c{i}" for i in range(len(b.columns) + 1)])

    columns = [id_col, *keep]
    schema = ", ".join(f"c{i} {k}" for i, k in enumerate([*[docs.schema[c].dataType.simpleString() for c in columns], "double", "boolean"]))
    return (docs.select(F.col(text_col).alias("__text"), *[F.col(c).alias(f"__{i}") for i, c in enumerate(columns)])
            .mapInArrow(run, schema).toDF(*columns, "score", "kept"))
