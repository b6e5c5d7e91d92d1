"""Language identification by a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over a window, the strongest answer of each
filter is kept, and a softmax layer names the language.  The network is trained here, in numpy,
on labelled texts.  A text is cut into windows of one length that cover all of it; the windows'
probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.arrow_text import text_slices
from panelforge.llm.text_signals import text_bytes

WIDTHS = (2, 3, 4, 5)
FILTERS, EMBEDDING, WINDOW = 12, 6, 256
#: Labelled texts per language that train the network, and the characters taken of each.
TEXTS_PER_LANGUAGE, TRAINING_CHARACTERS = 600, 400
UNKNOWN = "und"


def _patches(e: np.ndarray, width: int) -> np.ndarray:
    """``(windows, places, width * embedding)`` of embedded windows ``(windows, length, embedding)``."""
    n, t, d = e.shape
    s = e.strides
    return np.lib.stride_tricks.as_strided(e, (n, t - width + 1, width * d), (s[0], s[1], s[2]), writeable=False)


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        return cls(languages, draw(256, EMBEDDING, by=0.5), [draw(w * EMBEDDING, FILTERS, by=(w * EMBEDDING) ** -0.5) for w in WIDTHS],
                   [np.zeros(FILTERS, np.float32) for _ in WIDTHS], draw(FILTERS * len(WIDTHS), len(languages), by=0.1),
                   np.zeros(len(languages), np.float32))

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        e = self.embedding[x]
        tops, places = [], []
        for w, f, o in zip(WIDTHS, self.filters, self.offsets, strict=True):
            a = _patches(e, w) @ f
            places.append(a)
            tops.append(np.maximum(a.max(axis=1) + o, 0))
        return np.concatenate(tops, 1), e, places

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """A row per window of bytes, a column per language."""
        z = self._pooled(x)[0] @ self.out + self.bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def step(self, x: np.ndarray, y: np.ndarray, rate: float, memory: dict) -> None:
        """One training step on windows ``x`` with languages ``y``."""
        top, e, places = self._pooled(x)
        z = top @ self.out + self.bias
        z = np.exp(z - z.max(1, keepdims=True))
        dz = (z / z.sum(1, keepdims=True) - np.eye(len(self.bias), dtype=np.float32)[y]) / len(x)
        grads = {"out": top.T @ dz, "bias": dz.sum(0), "embedding": np.zeros_like(self.embedding)}
        dtop = (dz @ self.out.T) * (top > 0)
        rows = np.arange(len(x))[:, None]
        for i, w in enumerate(WIDTHS):
            d = dtop[:, i * FILTERS:(i + 1) * FILTERS]
            at = places[i].argmax(axis=1)
            patch = _patches(e, w)[rows, at]  # what each filter answered to
            grads[f"filters{i}"] = np.einsum("bf,bfk->kf", d, patch)
            grads[f"offsets{i}"] = d.sum(0)
            back = (d[:, :, None] * self.filters[i].T[None]).reshape(len(x), FILTERS, w, EMBEDDING)
            np.add.at(grads["embedding"], x[rows[:, :, None], at[:, :, None] + np.arange(w)], back)
        memory["n"] = n = memory.get("n", 0) + 1
        for name, g in grads.items():  # Adam
            value = getattr(self, name.rstrip("0123456789"))
            value = value[int(name[-1])] if name[-1].isdigit() else value
            m, v = memory.setdefault(name, (np.zeros_like(value), np.zeros_like(value)))
            m[:], v[:] = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            value -= rate * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.999**n)) + 1e-8)


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that cover all bytes of all texts, their texts, and the bytes of each; zeros fill up the last."""
    data, bounds = text_bytes(texts)
    size = np.diff(bounds)
    step = WINDOW - max(WIDTHS) + 1  # no trigram and the like is lost between two windows
    many = np.maximum(-(-size // step), 1)
    owner = np.repeat(np.arange(len(size)), many)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)) * step
    length = np.minimum(size[owner] - start, WINDOW)
    at = np.arange(WINDOW)
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    x = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[bounds[owner] + start]
    x[at >= length[:, None]] = 0
    return x, owner, length


def fit_language(docs: DataFrame, text_col: str = "text", label_col: str = "lang", seed: int = 0) -> ByteNetwork | None:
    """Train on about ``TEXTS_PER_LANGUAGE`` different texts of every label; None if there are none.

    The texts are chosen by a hash of the text, so copies count once, and the characters taken of each start at a
    hashed place.  The number of labels must be small enough for one row each on the driver.
    """
    rows = docs.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(label_col).alias("lang"), F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text"))
    texts = rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()
    if not texts:
        return None
    # A text is drawn if its hash, spread over 0 to 1, lies below the share that its language needs.
    share = F.create_map(*[F.lit(v) for r in texts for v in (r.lang, TEXTS_PER_LANGUAGE / max(r.n, 1))])[F.col("lang")]
    start = F.pmod("h", F.greatest(F.length("text") - TRAINING_CHARACTERS, F.lit(1))) + 1
    drawn = rows.where(F.pmod(F.xxhash64("h"), F.lit(1 << 30)) < share * (1 << 30)).select(
        "lang", F.col("text").substr(start.cast("int"), F.lit(TRAINING_CHARACTERS)).alias("part"))
    rows = sorted(drawn.distinct().collect())
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    x, owner, length = windows(pa.array([r.part for r in rows], pa.large_string()))
    y = np.array([languages.index(r.lang) for r in rows])[owner]
    rng = np.random.default_rng(seed)
    net, memory = ByteNetwork.new(languages, rng), {}
    rounds = max(3, 12_000 // len(x))
    for r in range(rounds):
        order = rng.permutation(len(x))
        for a in range(0, len(x), 64):
            part = order[a:a + 64]
            net.step(x[part], y[part], 0.01 * (1 - r / rounds), memory)
    return net


def predict_language(docs: DataFrame, model: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``lang_pred`` and ``score``, the language's mean probability.

    Texts that are null or have no letter get ``und`` and score 0, and so does every text without a model.  Repeated
    rows give repeated results; other columns are ignored whatever their names; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, texts in text_slices(b.column(1), 2 << 20):
                n = len(texts)
                known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                name, score = np.full(n, UNKNOWN, object), np.zeros(n)
                if model is not None and known.any():
                    x, owner, length = windows(texts)
                    p = np.concatenate([model.probabilities(x[a:a + 64]) for a in range(0, len(x), 64)])
                    mean = np.stack([np.bincount(owner, p[:, i] * length, n) for i in range(p.shape[1])], 1)
                    mean /= np.maximum(np.bincount(owner, length, n), 1)[:, None]
                    name = np.where(known, np.array(model.languages, object)[mean.argmax(1)], UNKNOWN)
                    score = np.where(known, mean.max(1).clip(0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(first, n), pa.array(name, pa.string()), pa.array(score)],
                                                 ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
            .mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col))


def held_out(id_col: Column) -> Column:
    """A fixed quarter of all ids, kept from training."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(False))
