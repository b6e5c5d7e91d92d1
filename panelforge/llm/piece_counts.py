"""Number of greedy word pieces of whole texts, in time linear in their length.

Words are cut greedily into the longest pieces of a vocabulary.  A trie over the vocabulary
carries, at every node, a failure link and the number of pieces that are settled when the next
character does not continue the node.  One walk over a word then yields its count; no piece is ever
cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.arrow_text import distinct_words, text_slices

MARK = "▁"


class CountingTrie:
    """Counts greedy longest pieces; a character that starts no piece counts as its UTF-8 bytes."""

    def __init__(self, pieces: Iterable[str]):
        pieces = {p for p in pieces if p}
        self.next: list[dict[str, int]] = [{}]
        worth = {0: 0}
        for text in sorted(pieces) + sorted({c for p in pieces for c in p} - pieces):
            node = 0
            for c in text:
                node = self.next[node].setdefault(c, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            worth[node] = 1 if text in pieces else len(text.encode())
        self.fail, self.settled = [0] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:  # parents before children
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if node in worth:
                        self.settled[node] = worth[node]
                        continue
                    at, done = self.fail[parent], self.settled[parent]
                    while c not in self.next[at]:
                        at, done = self.fail[at], done + self.settled[at]
                    self.fail[node], self.settled[node] = self.next[at][c], done
            level = below

    def count(self, word: str) -> int:
        node = total = 0
        step, fail, settled = self.next, self.fail, self.settled
        for c in word:
            while (to := step[node].get(c)) is None:
                if not node:
                    total += len(c.encode())
                    to = 0
                    break
                total += settled[node]
                node = fail[node]
            node = to
        while node:
            total += settled[node]
            node = fail[node]
        return total


@lru_cache(maxsize=2)
def _trie(model: bytes) -> CountingTrie:
    from sentencepiece import sentencepiece_model_pb2 as pb

    spec = pb.ModelProto()
    spec.ParseFromString(model)
    return CountingTrie(p.piece for p in spec.pieces if p.type == 1)


def count_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words`` and ``n_tokens``.

    Words are parted by ASCII white space, get the word mark of the vocabulary in ``model`` (a SentencePiece
    file) in front, and are cut greedily.  A null or empty text has no tokens; repeated rows give repeated
    results; other columns are ignored whatever their names; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary file, well under a MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(shared.value)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                words, index, ends = distinct_words(texts)
                each = np.fromiter((trie.count(MARK + w) for w in words.to_pylist()), np.int64, len(words))
                upto = np.append(0, np.cumsum(each[index]))[ends]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(np.diff(ends, prepend=0)),
                     pa.array(np.diff(upto, prepend=0))], [id_col, "n_words", "n_tokens"])

    return docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).mapInArrow(
        run, T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_tokens", T.LongType())]))
