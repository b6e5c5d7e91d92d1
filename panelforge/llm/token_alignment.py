"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cut the same bytes: a byte-level one (A) and a SentencePiece one (B).  Where tokens of both
end at the same byte, a group ends; an A and a B token whose bytes overlap are linked.  Everything happens on
flat Arrow columns of many documents at once: token lists are flattened with the numbers of their parents,
running sums of token lengths give each token's end in its document, a hash join on document and end finds
the shared ends, and grouped tables count links.

How often the corpus links two ids takes one pass of partial counts, which Spark merges, and a second pass that
looks the totals up.  The most frequent id pairs, a bounded number, are sent to every task; links of all others
are joined with the table of counts by Spark.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.arrow_text import text_slices
from panelforge.session import stored

MARK = "▁"
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are lined up together.
SLICE_BYTES = 2 << 20
#: Bytes of distinct runs that are encoded as one text.
CHUNK_BYTES = 4 << 10
#: Id pairs whose counts every task receives, the most frequent ones.
COMMON_PAIRS = 100_000


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, all other bytes in turn for the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of large strings."""
    return (np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1],
            np.frombuffer(texts.buffers()[2] or b"", np.uint8))


def _visible(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Whether characters with these last two bytes are surely no white space."""
    wide = np.isin(last, [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]) & np.isin(before, [0xC2, 0x9A, 0x80, 0x81])
    return (last > 32) & (last != 127) & ~wide


def distinct_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct runs of characters that no token of either tokenizer crosses, and each text's runs.

    A run starts with a space that follows a visible character.  The second array names the runs of all
    texts in order, the third the text of each.
    """
    offsets, data = _buffers(texts)
    starts = np.zeros(len(data), bool)
    starts[2:] = (data[2:] == 32) & _visible(data[1:-1], data[:-2])
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    cuts = np.append(np.flatnonzero(starts), offsets[-1])
    runs = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), texts.buffers()[2]).dictionary_encode()
    return runs.dictionary, runs.indices.to_numpy(), np.searchsorted(offsets[1:], cuts[:-1], "right")


class Aligner:
    """Lines up the tokens of a byte-level vocabulary (a ``tokenizers`` file) and a SentencePiece model."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        spec, to_byte = json.loads(byte_level), byte_characters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = [ranks[bytes(map(to_byte.__getitem__, "".join(m if isinstance(m, list) else m.split(" "))))]
                  for m in spec["model"]["merges"]]
        if spec["normalizer"] or merged != sorted(merged):
            raise ValueError("a byte-level vocabulary is needed that keeps the text and numbers its tokens in merge order")
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        names = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode()
                        for i, p in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t], np.int64) for t in (self.a_bytes, self.b_bytes))
        self.mark = self.b.piece_to_id(MARK)
        ids = [str(i) for i in range(max(len(self.a_bytes), len(names)))]
        self.written = pa.array([s + i for s in ("", ",", ";", "|") for i in ids], pa.large_string())

    def _tokens(self, runs: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """A and B ids of each run, and whether the bytes of both are the run's.

        Neighbouring runs are encoded as one text where no token can cross from one into the next.
        """
        offsets, data = _buffers(runs)
        ends = offsets[1:]
        last = np.maximum(ends - 1, 1)
        apart = ~_visible(data[last], data[last - 1]) if len(data) > 1 else np.ones(len(ends), bool)
        apart[1:] |= ends[1:] // CHUNK_BYTES > ends[:-1] // CHUNK_BYTES
        stops = np.union1d(np.flatnonzero(apart) + 1, [len(ends)]).tolist()
        same = np.ones(len(ends), bool)
        raw = data.tobytes()
        todo = list(zip([0, *stops], stops, strict=False))[::-1] if len(ends) else []
        ids, stop = ([], []), ([], [])
        while todo:
            i, j = todo.pop()
            part = raw[offsets[i]:offsets[j]]
            text = part.decode()
            found = (self.a.encode_ordinary(text),
                     [self.mark] if text == " " else self.b.encode(text[1:], num_threads=1))  # which puts the space back
            pieces = [list(map(names.__getitem__, x)) for names, x in zip((self.a_bytes, self.b_bytes), found, strict=True)]
            if any(b"".join(x) != part for x in pieces):
                if j - i > 1:
                    todo += [(k, k + 1) for k in range(i, j)][::-1]
                else:
                    same[i] = False
                continue
            for side in (0, 1):
                ids[side].extend(found[side])
                stop[side].append(offsets[i] + np.cumsum(np.fromiter(map(len, pieces[side]), np.int64)))
        lists = []
        for side in (0, 1):
            upto = np.searchsorted(np.concatenate([np.zeros(0, np.int64), *stop[side]]), ends, "right")
            lists.append(pa.LargeListArray.from_arrays(pa.array(np.append(0, upto)), pa.array(ids[side], pa.int64())))
        return *lists, same

    def align(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Tokens, shared ends and links of all ``texts``; the first word of each is read as if after a space.

        A text that either vocabulary does not give back byte by byte has no tokens.
        """
        space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
        runs, index, doc = distinct_runs(texts)
        a, b, same = self._tokens(runs)
        good = (np.bincount(doc, ~same[index], len(texts)) == 0)[doc] if len(doc) else np.zeros(0, bool)
        index, doc = index[good], doc[good]
        out = {}
        for side, lists, sizes in (("a", a, self.a_sizes), ("b", b, self.b_sizes)):
            tokens = lists.take(pa.array(index))
            out[side] = tokens.flatten().to_numpy()
            out[f"{side}_doc"] = doc[pc.list_parent_indices(tokens).to_numpy()]
            out[f"{side}_end"] = np.cumsum(sizes[out[side]])
        # Both cut the same bytes, so an end in the running text is an end in its document.
        before = np.append(0, out["a_end"])[np.searchsorted(out["a_doc"], np.arange(len(texts) + 1))]
        keys = [pa.table({"doc": out[f"{s}_doc"], "end": out[f"{s}_end"] - before[out[f"{s}_doc"]]}) for s in "ab"]
        shared = keys[0].join(keys[1], ["doc", "end"], join_type="inner", use_threads=False)
        out["group_doc"] = shared["doc"].to_numpy()
        out["group_end"] = shared["end"].to_numpy() + before[out["group_doc"]]
        upto = {s: self._ended(out[f"{s}_end"], before[-1]) for s in ("a", "b", "group")}
        # Each end of a token closes one link, between the A and the B token that hold its last byte.
        ends = np.flatnonzero(np.diff(upto["a"]) | np.diff(upto["b"]))
        at = upto["a"][ends]
        out["link_doc"], out["link_a"], out["link_b"] = out["a_doc"][at], out["a"][at], out["b"][upto["b"][ends]]
        out["a_group"], out["b_group"] = upto["group"][out["a_end"] - 1], upto["group"][out["b_end"] - 1]
        return out

    @staticmethod
    def _ended(ends: np.ndarray, size: int) -> np.ndarray:
        """How many of ``ends`` lie at or before each byte position."""
        marks = np.zeros(size + 1, np.int32)
        marks[ends] = 1
        return np.cumsum(marks, dtype=np.int32)

    def digests(self, found: dict[str, np.ndarray], n: int) -> list[str]:
        """Per text the SHA-256 of its groups: A ids, a bar and B ids, groups parted by semicolons; empty without tokens."""
        a, b, count = found["a_group"], found["b_group"], len(self.written) // 4
        groups = len(found["group_end"])
        at_a = np.arange(len(a)) + np.append(0, np.cumsum(np.bincount(b, minlength=groups)))[a]  # after the B ids before
        at_b = np.arange(len(b)) + np.cumsum(np.bincount(a, minlength=groups))[b]
        items = np.zeros(len(a) + len(b), np.int64)

        def fresh(x: np.ndarray) -> np.ndarray:
            return np.append(True, x[1:] != x[:-1])[:len(x)]

        items[at_a] = found["a"] + count * np.where(fresh(found["a_doc"]), 0, np.where(fresh(a), 2, 1))
        items[at_b] = found["b"] + count * np.where(fresh(b), 3, 1)
        text = self.written.take(pa.array(items))
        offsets, data = _buffers(text)
        docs = np.arange(n + 1)
        ends = offsets[np.searchsorted(found["a_doc"], docs) + np.searchsorted(found["b_doc"], docs)].tolist()
        return [hashlib.sha256(data[x:y]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=2)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a << 32 | b


def count_links(docs: DataFrame, byte_level: bytes, pieces: bytes, text_col: str = "text") -> DataFrame:
    """``(pair, n)``: how many rows of ``docs`` link the two ids of ``pair``, the A id in its upper half."""
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))  # two vocabulary files of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for _, texts in text_slices(batch.column(0), SLICE_BYTES):
                found = aligner.align(texts)
                links = pa.table({"doc": found["link_doc"], "pair": _pairs(found["link_a"], found["link_b"])})
                once = links.group_by(["doc", "pair"], use_threads=False).aggregate([])
                yield from once.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(
                    ["pair", "n"]).to_batches()

    return docs.select(text_col).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, id_col: str = "doc_id", text_col: str = "text",
                 common: int = COMMON_PAIRS) -> DataFrame:
    """One row per row of ``docs``: how its tokens under both vocabularies line up.

    Columns: ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose id pair is
    linked in as many documents as any pair of its A id), ``count_sum`` (documents that link the pair, summed over
    links) and ``groups_sha256``.  A null or empty text, or one that a vocabulary does not give back, has no
    tokens: zeros and an empty digest.  Repeated rows count each time; other columns are ignored whatever
    their names; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    counts = stored(count_links(docs, byte_level, pieces, text_col), "token-links")
    a_id = F.shiftright("pair", 32)
    best = counts.groupBy(a_id.alias("a")).agg(F.max("n").alias("best"))  # at most one row per id of the vocabulary
    frequent = counts.orderBy(F.desc("n"), "pair").limit(common).toPandas().sort_values("pair")
    highest = best.toPandas()
    shared = spark.sparkContext.broadcast((byte_level, pieces, frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64),
                                           highest["a"].to_numpy(np.int64), highest["best"].to_numpy(np.int64)))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    fields = [T.StructField("row", T.LongType()), T.StructField(id_col, docs.schema[id_col].dataType),
              *[T.StructField(c, T.LongType()) for c in names], T.StructField("groups_sha256", T.StringType()),
              T.StructField("rare", T.ArrayType(T.LongType()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *files, known, known_n, ids, tops = shared.value
        aligner = _aligner(*files)
        top = np.zeros(len(aligner.a_bytes), np.int64)
        top[ids] = tops
        for batch in batches:
            for first, texts in text_slices(batch.column(2), SLICE_BYTES):
                found, n = aligner.align(texts), len(texts)
                pair, doc = _pairs(found["link_a"], found["link_b"]), found["link_doc"]
                at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
                hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
                count = known_n[at[hit]]
                total = np.zeros(n, np.int64)
                np.add.at(total, doc[hit], count)
                is_best = count == top[found["link_a"][hit]]
                rare_ends = np.append(0, np.cumsum(np.bincount(doc[~hit], minlength=n))).astype(np.int32)
                columns = [np.bincount(found[c], minlength=n) for c in ("a_doc", "b_doc", "group_doc", "link_doc")]
                columns += [np.bincount(doc[hit][is_best], minlength=n), total]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), batch.column(1).slice(first, n),
                     *[pa.array(c.astype(np.int64)) for c in columns], pa.array(aligner.digests(found, n), pa.string()),
                     pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(pair[~hit]))], [f.name for f in fields])

    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("__id"),
                              F.col(text_col).alias("__text")).mapInArrow(run, T.StructType(fields)), "aligned-tokens")
    # What is left are pairs outside the most frequent ones, so no key of this join is hot.
    rare = rows.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("times"))
    rare = (rare.join(counts, "pair").withColumn("a", a_id).join(F.broadcast(best), "a").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("n")).alias("more_sum"),
                 F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best")))
    joined = rows.join(rare, "row", "left")
    return joined.select(id_col, *names[:4], *[(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in
                                               (("n_best", "more_best"), ("count_sum", "more_sum"))], "groups_sha256")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The vocabulary file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
