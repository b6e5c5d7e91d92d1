"""SentencePiece encoding and decoding of whole texts.

A merge-type (BPE) SentencePiece vocabulary is applied with an agenda: every pair
of adjacent symbols that forms a known piece waits with its score, the best pair
(ties: leftmost) is merged, and its two new neighbours join the agenda.  Characters
that end without a piece become byte pieces.

No piece holds a word mark after another character, so merges never cross from one
word into the next.  Each slice of an Arrow batch is therefore reduced to its distinct
words.  Short words keep their agendas as columns of one array and advance together,
long ones use a heap.  The distinct words are encoded by the sentencepiece library too;
where the two differ the library's ids are kept and counted in ``corrected``.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"
#: Longest word, in characters, that shares an array of agendas with others.
SHORT = 48
#: Words that share one array.
GROUP = 8_000
#: Bytes of text whose distinct words are encoded together.
SLICE_BYTES = 4 << 20
_NEVER = np.iinfo(np.int32).max


class PairTable:
    """An open-addressing table from two symbols to the rank and id of their merged piece."""

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]], bits: int = 20):
        self.shift = np.uint64(64 - bits)
        self.keys = np.full((1 << bits) + 64, -1, np.int64)
        self.rank = np.full((1 << bits) + 64, _NEVER, np.int32)
        self.piece = np.zeros((1 << bits) + 64, np.int32)
        left, right = np.array(list(pairs), np.int64).reshape(-1, 2).T
        self.probes = 1
        for key, slot, (rank, piece) in zip((left << 32 | right).tolist(), self._slots(left << 32 | right).tolist(),
                                            pairs.values(), strict=True):
            p = 0
            while self.keys[slot + p] != -1:
                p += 1
            self.keys[slot + p], self.rank[slot + p], self.piece[slot + p] = key, rank, piece
            self.probes = max(self.probes, p + 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The slot of each pair; pairs that form no piece get the last slot, whose rank is never."""
        keys = left.astype(np.int64) << 32 | right
        at = self._slots(keys)
        found = np.where(self.keys[at] == keys, at, len(self.keys) - 1)
        for p in range(1, self.probes):
            todo = np.flatnonzero((found == len(self.keys) - 1) & (self.keys[at + p - 1] != -1))
            if not len(todo):
                break
            hit = self.keys[at[todo] + p] == keys[todo]
            found[todo[hit]] = at[todo[hit]] + p
        return found


class AgendaEncoder:
    """Encodes words with the pieces, scores and byte pieces of one BPE model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as pb

        self.library = SentencePieceProcessor(model_proto=model)
        spec = pb.ModelProto()
        spec.ParseFromString(model)
        norm = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback:
            raise ValueError("a merge-type model with byte pieces is needed")
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only models that keep the text as it is, with a leading word mark, are supported")
        if any(MARK in p.piece.lstrip(MARK) for p in spec.pieces):
            raise ValueError("the vocabulary has pieces that cross words")
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == 1}
        self.cost = {p.piece: -p.score for p in spec.pieces if p.type == 1}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = self.library.eos_id()
        order = {c: r for r, c in enumerate(sorted(set(self.cost.values())))}
        symbols = dict(self.ids)
        for c in {c for p in self.ids for c in p}:
            symbols.setdefault(c, len(spec.pieces) + len(symbols))
        self.symbol = np.full(0x110000, -1, np.int32)  # of a character; -1 is in no piece
        for c, i in symbols.items():
            if len(c) == 1:
                self.symbol[ord(c)] = i
        self.table = PairTable({(symbols[p[:k]], symbols[p[k:]]): (order[self.cost[p]], i)
                                for p, i in self.ids.items() for k in range(1, len(p))
                                if p[:k] in symbols and p[k:] in symbols})
        self.pieces = len(spec.pieces)

    def word(self, word: str) -> list[int]:
        """Ids of one word, whose spaces are word marks."""
        cost, push, pop = self.cost.get, heapq.heappush, heapq.heappop
        symbols, n = list(word), len(word)
        symbols.append("")  # ends the word; nothing merges with it
        after, before = list(range(1, n + 1)), list(range(-1, n))
        agenda = []
        for i, pair in enumerate(map(add, word, word[1:])):
            if (c := cost(pair)) is not None:
                agenda.append((c, i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = pop(agenda)
            left = symbols[i]
            if not left or left + symbols[j := after[i]] != piece or len(left) == len(piece):
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = piece, ""
            if (k := after[j] if j < n else n) < n:
                if (c := cost(pair := piece + symbols[k])) is not None:
                    push(agenda, (c, i, pair))
            after[i] = k
            before[k] = i
            if (h := before[i]) >= 0 and (c := cost(pair := symbols[h] + piece)) is not None:
                push(agenda, (c, h, pair))
        out = []
        for s in filter(None, symbols):
            i = self.ids.get(s)
            out.extend([i] if i is not None else [self.bytes[b] for b in s.encode()])
        return out

    def short_words(self, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words of at most ``SHORT`` characters, and how many each has.

        ``chars`` holds the words' code points one after another.  Row ``i`` of ``agenda`` has, for each
        word, the rank and position of the pair that starts at its character ``i``.
        """
        n, size = len(lengths), int(lengths.max(initial=1))
        starts = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(n), lengths)
        place = np.arange(len(chars)) - starts[word]
        sym = np.full((size + 1, n), -2, np.int32)  # the last row ends every word
        sym[place, word] = self.symbol[chars]
        agenda = np.full((size + 1, n), _NEVER, np.int64)
        first = np.flatnonzero(place < lengths[word] - 1)
        rank = self.table.rank[self.table.find(sym[place[first], word[first]], sym[place[first] + 1, word[first]])]
        agenda[place[first], word[first]] = np.where(rank == _NEVER, _NEVER, rank.astype(np.int64) << 6 | place[first])
        after = np.repeat(np.arange(1, size + 2, dtype=np.int32)[:, None], n, 1)
        before = np.repeat(np.arange(-1, size, dtype=np.int32)[:, None], n, 1)
        before[0] = size
        after[lengths - 1, np.arange(n)] = size
        live = np.arange(n)
        while len(live):
            best = (agenda[:size, live] if len(live) < n else agenda[:size]).min(axis=0)
            keep = best != _NEVER
            live, i = live[keep], best[keep] & 63
            j = after[i, live]
            piece = self.table.piece[self.table.find(sym[i, live], sym[j, live])]
            k, h = after[j, live], before[i, live]
            sym[i, live], sym[j, live] = piece, -3
            agenda[j, live] = _NEVER
            after[i, live] = k
            before[k, live] = i
            for a, left, right in ((i, piece, sym[k, live]), (h, sym[h, live], piece)):
                rank = self.table.rank[self.table.find(left, right)]
                agenda[a, live] = np.where(rank == _NEVER, _NEVER, rank.astype(np.int64) << 6 | a)
            after[size], before[size], sym[size], agenda[size] = size, size, -2, _NEVER
        kept = np.flatnonzero(sym[place, word] != -3)
        ids, owner = sym[place[kept], word[kept]], word[kept]
        odd = np.flatnonzero((ids < 0) | (ids >= self.pieces))
        if len(odd):  # characters without a piece: their bytes
            parts = [[self.bytes[b] for b in chr(c).encode()] for c in chars[kept[odd]].tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[odd] = [len(x) for x in parts]
            ids, owner = np.repeat(ids, sizes), np.repeat(owner, sizes)
            at = (np.cumsum(sizes) - sizes)[odd]
            for a, x in zip(at.tolist(), parts, strict=True):
                ids[a:a + len(x)] = x
        return ids, np.bincount(owner, minlength=n)

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids of distinct words that start with a space, each word's number of ids, and the words corrected."""
        texts = words.to_pylist()
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(lengths, kind="stable")
        short = order[lengths[order] <= SHORT]
        found, sizes = [], np.zeros(len(texts), np.int64)
        for part in np.array_split(short, max(1, len(short) // GROUP)):  # words of like length together
            text = "".join(map(texts.__getitem__, part.tolist())).replace(" ", MARK)
            ids, sizes[part] = self.short_words(np.frombuffer(text.encode("utf-32-le"), np.uint32), lengths[part])
            found.append(ids)
        for i in order[len(short):].tolist():
            ids = self.word(texts[i].replace(" ", MARK))
            found.append(np.array(ids, np.int32))
            sizes[i] = len(ids)
        flat = self._in_order(np.concatenate(found), sizes[order], order)
        checked = self.library.encode([w[1:] for w in texts], num_threads=1)
        for i in np.flatnonzero(lengths == 1).tolist():
            checked[i] = self.word(MARK)  # a mark alone would be an empty text to the library
        right = np.fromiter(map(len, checked), np.int64, len(checked))
        theirs = np.fromiter(chain.from_iterable(checked), np.int32, int(right.sum()))
        if np.array_equal(sizes, right) and np.array_equal(flat, theirs):
            return flat, sizes, 0
        ours = np.split(flat, np.cumsum(sizes)[:-1])
        return theirs, right, sum(x.tolist() != y for x, y in zip(ours, checked, strict=True))

    @staticmethod
    def _in_order(flat: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Segments of ``flat`` that stand in ``order``, put back in the order of their numbers."""
        starts = np.empty_like(sizes)
        many = np.empty_like(sizes)
        starts[order], many[order] = np.cumsum(sizes) - sizes, sizes
        ends = np.cumsum(many)
        return flat[np.arange(len(flat)) + np.repeat(starts - (ends - many), many)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids of all texts one after another, where each text ends, and the words corrected."""
        spaced = pc.replace_substring(texts.cast(pa.large_string()), MARK, " ")
        space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        spaced = pc.if_else(pc.equal(spaced, none), none, pc.binary_join_element_wise(space, spaced, none))
        offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
        data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)
        blank = data == 32
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts[:offsets[0]] = starts[offsets[-1]:] = False
        cuts = np.append(np.flatnonzero(starts), offsets[-1])
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), spaced.buffers()[2])
        coded = words.dictionary_encode()
        flat, sizes, corrected = self.words(coded.dictionary)
        index = coded.indices.to_numpy()
        first, many = (np.cumsum(sizes) - sizes)[index], sizes[index]
        ends = np.cumsum(many)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - many), many)
        upto = np.append(0, ends)[np.searchsorted(cuts, offsets[1:])]
        return flat[take], upto, corrected


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> AgendaEncoder:
    return AgendaEncoder(model)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive rows of about ``SLICE_BYTES`` each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + SLICE_BYTES)))
        yield texts.slice(a, b - a)
        a = b


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 texts: bool = True) -> DataFrame:
    """One row per row of ``docs``: its id, ids, decoded text and their digests.

    Columns: ``id_col``, ``n_tokens``, ``ids`` (array of int, the end id last),
    ``decoded`` (the library's text of those ids), ``ids_sha256`` (of the decimal ids joined by
    one space), ``decoded_sha256`` and ``corrected`` (distinct words encoded
    together with this row where the library had other ids, normally 0).  With ``texts=False`` ``ids`` and ``decoded`` are left out.

    A null text counts as empty and has the end id alone; repeated rows give repeated results;
    other columns are ignored whatever their names; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary file, well under a MB
    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
              T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType()),
              T.StructField("corrected", T.LongType())]
    if texts:
        fields += [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        decimal = [str(i) for i in range(encoder.pieces)]
        for batch in batches:
            done = 0
            for part in _slices(batch.column(1)):
                flat, ends, corrected = encoder.encode(pc.fill_null(part, ""))
                flat = np.insert(flat, ends, encoder.end).astype(np.int32)
                bounds = np.append(0, ends + np.arange(1, len(ends) + 1)).astype(np.int32)
                rows, decoded = [], []
                for a, b in pairwise(bounds.tolist()):
                    ids = flat[a:b].tolist()
                    text = encoder.library.decode(ids)
                    rows.append((b - a, hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                                 hashlib.sha256(text.encode()).hexdigest(), corrected))
                    if texts:
                        decoded.append(text)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                if texts:
                    columns += [pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(part)), *columns],
                                                 [f.name for f in fields])
                done += len(part)

    types = [pa.int64(), pa.string(), pa.string(), pa.int64()]
    return docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).mapInArrow(
        run, T.StructType(fields))


def model_bytes(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``, or the BPE model in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()
