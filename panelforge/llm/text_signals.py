"""Cheap figures of whole texts, computed for all texts of an Arrow slice at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelforge.llm.arrow_text import distinct_words

_MARKS = np.isin(np.arange(256), np.frombuffer(b"#$%&*<=>@[\\]^_`{|}~", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LOWER = (np.arange(256) >= 97) & (np.arange(256) <= 122)

NAMES = ("words", "repeats", "distinct", "marks", "upper", "bangs", "mean_length")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    upto = np.append(0, np.cumsum(flags, dtype=np.int64))
    return upto[bounds[1:]] - upto[bounds[:-1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large-string array without nulls, and the bounds of its texts in them."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def text_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Number of words; shares of words that repeat the one before, of distinct words, and of words with an
    exclamation mark; marks and ASCII capitals as shares of all bytes and letters; mean word length in bytes."""
    data, bounds = text_bytes(texts)
    _, index, ends = distinct_words(texts)
    many = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(many)), many)
    again = np.append(False, (index[1:] == index[:-1]) & (owner[1:] == owner[:-1]))[:len(index)]
    words = np.maximum(many, 1)
    pairs = np.sort(owner * (int(index.max(initial=0)) + 1) + index)
    new = np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]
    size = np.maximum(np.diff(bounds), 1)
    upper, lower = _per_text(_UPPER[data], bounds), _per_text(_LOWER[data], bounds)
    return {"words": many, "repeats": np.bincount(owner, again, len(many)) / words,
            "distinct": np.bincount(owner, new, len(many)) / words, "marks": _per_text(_MARKS[data], bounds) / size,
            "upper": upper / np.maximum(upper + lower, 1), "bangs": _per_text(data == 33, bounds) / words,
            "mean_length": _per_text(data > 32, bounds) / words}
