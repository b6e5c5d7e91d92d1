"""Helpers that look at whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, size: int = 16 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive rows of about ``size`` bytes with the number of their first row; nulls come as empty texts."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + size)))
        yield a, pc.fill_null(texts.slice(a, b - a), "").cast(pa.large_string())
        a = b


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of each text's words in turn, and where each text's words end.

    Words are parted by ASCII white space.
    """
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten().dictionary_encode()
    index = words.indices.to_numpy()
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64))
    empty = pc.index(words.dictionary, pa.scalar("", words.dictionary.type)).as_py()
    if empty >= 0:  # what stands before leading and after trailing white space
        kept = index != empty
        ends = np.append(0, np.cumsum(kept))[ends]
        index = index[kept]
    return words.dictionary, index, ends
