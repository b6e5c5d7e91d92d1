"""Near-duplicate texts: dart signatures over word shingles, banded buckets, exact comparison.

Two texts are linked when their sets of word shingles have a Jaccard similarity of at least
``similarity``; classes are the connected groups of linked texts.

1. One pass over the texts gives each row a digest of its shingles, a signature cut into bands,
   and its shingles as 32-bit hashes.  Texts with equal shingles fall together before anything else,
   so a text copied a million times takes part once.
2. Texts that share a band meet in a bucket.  Each is compared with the bucket's most central text,
   the one that meets most others over all bands; in a group of edited copies that is the original or
   close to it.  This takes one comparison per text and bucket at most, not all pairs.
3. Buckets whose texts are still in different classes are then compared in full, block by block,
   so no link between different texts is lost for want of a central text.  A pair of blocks returns the local
   class of each text, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.arrow_text import distinct_words, text_slices
from panelforge.llm.components import connected_components, matrix_components
from panelforge.llm.darts import mix, signatures
from panelforge.session import stored


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct word shingles of each text, their numbers of occurrences and their texts.

    A text of fewer words has one shingle, all of it; a text without words has none.
    """
    vocabulary, index, ends = distinct_words(texts)
    hashes = pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)[index]
    many = np.diff(ends, prepend=0)
    count = np.where(many > 0, np.maximum(many - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(many)), count)
    start = np.arange(len(owner)) + np.repeat(ends - many - (np.cumsum(count) - count), count)
    last = ends[owner]
    out = np.zeros(len(owner), np.uint64)
    for i in range(words):
        inside = start + i < last
        out = mix(out + np.where(inside, hashes[np.minimum(start + i, len(hashes) - 1)] if len(hashes) else 0, 0)
                  .astype(np.uint64))
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    new = np.append(True, (out[1:] != out[:-1]) | (owner[1:] != owner[:-1]))[:len(out)]
    first = np.flatnonzero(new)
    return out[first], np.diff(np.append(first, len(out))), owner[first]


def _sketches(docs: DataFrame, words: int, bands: int, rows: int, repeats: bool) -> DataFrame:
    """``digest``, ``bands`` and ``shingles`` of each ``__text``, beside ``__id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1), 4 << 20):
                n = len(texts)
                found, counts, owner = shingles(texts, words)
                weights = counts if repeats else np.ones(len(found), np.int64)
                sign = signatures(found, weights.astype(np.float64), owner, n, bands * rows)
                band = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
                for r in range(rows):
                    band = mix(band + sign[:, r::rows])
                if repeats:  # the m-th occurrence of a shingle is an element of its own
                    at = np.repeat(np.arange(len(found)), counts)
                    nth = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
                    found, owner = mix(found[at] + nth.astype(np.uint64)), owner[at]
                many = np.bincount(owner, minlength=n)
                sums = np.zeros((n, 2), np.uint64)
                for c in range(2):  # order does not matter to a sum
                    np.add.at(sums[:, c], owner, mix(found + np.uint64(c + 1)))
                digest = [None if m == 0 else row.tobytes() for m, row in zip(many, sums, strict=True)]
                offsets = np.append(0, np.cumsum(many)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(digest, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32), band.view(np.int64).ravel()),
                    pa.ListArray.from_arrays(offsets, (found >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    ["__id", "digest", "bands", "shingles"])

    fields = [T.StructField("__id", docs.schema["__id"].dataType), T.StructField("digest", T.BinaryType()),
              T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("shingles", T.ArrayType(T.IntegerType()))]
    return docs.mapInArrow(run, T.StructType(fields))


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of rows whose shingle sets are similar enough."""
    a = sets.select(F.col("row").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("row").alias("b"), F.col("shingles").alias("sb"))
    # The sizes alone rule out many pairs before the sets are compared.
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(a, "a").join(b, "b")
            .where((F.least(F.size("sa"), F.size("sb")) >= similarity * F.greatest(F.size("sa"), F.size("sb")))
                   & (both >= similarity * (F.size("sa") + F.size("sb") - both)))
            .select("a", "b"))


#: Texts of a bucket that are compared with as many others at once, and shingles counted at a time.
BLOCK, COLUMNS = 256, 8192


def _common(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Number of shingles that each set of ``a`` has in common with each of ``b``."""
    sides = []
    for sets in (a, b):
        sizes = sets.value_lengths().to_numpy(zero_copy_only=False)
        sides.append((sets.flatten().to_numpy(), np.repeat(np.arange(len(sets)), sizes), len(sets)))
    both = np.intersect1d(sides[0][0], sides[1][0])
    count = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(both), COLUMNS):
        part, matrices = both[start:start + COLUMNS], []
        for found, owner, n in sides:
            at = np.minimum(np.searchsorted(part, found), len(part) - 1)
            hit = part[at] == found
            m = np.zeros((n, len(part)), np.float32)
            m[owner[hit], at[hit]] = 1
            matrices.append(m)
        count += matrices[0] @ matrices[1].T
    return count


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """Each two of the ``chunks`` blocks of a bucket once, and each block with itself.

    A block lists its partners, the next half of the bucket's blocks in a ring, and every pair is dealt on its own.  A join
    on the bucket alone would leave all pairs of a large bucket to one task.
    """
    last = F.floor((F.col("chunks") - (2 * F.col("chunk") >= F.col("chunks")).cast("int")) / 2)
    listed = blocks.withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    other = blocks.select("bucket", *[F.col(c).alias(f"{c}_2") for c in ("chunk", "rows", "sets")])
    return (listed.withColumn("chunk_2", F.pmod(F.col("chunk") + F.col("step"), F.col("chunks")))
            .join(other, ["bucket", "chunk_2"]).repartition("bucket", "chunk", "chunk_2"))


def _links_in_full(rest: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Edges that join all similar texts ``a`` of each ``bucket`` of ``size`` texts."""
    chunks = F.ceil(F.col("size") / BLOCK)
    blocks = stored(rest.join(sets.withColumnRenamed("row", "a"), "a")
                    .groupBy("bucket", chunks.alias("chunks"), F.pmod(F.xxhash64("a"), chunks).alias("chunk"))
                    .agg(F.collect_list(F.struct("a", "shingles")).alias("t"))
                    .select("bucket", "chunks", "chunk", F.col("t.a").alias("rows"), F.col("t.shingles").alias("sets")), "blocks")
    pairs = _block_pairs(blocks).select(
        (F.col("chunk") == F.col("chunk_2")).alias("same"), "rows", "sets", "rows_2", "sets_2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, rows, x, rows_2, y in zip(*batch.columns, strict=True):
                x, y = x.values, y.values
                a, b = (r.values.to_numpy().astype(np.int64) for r in (rows, rows_2))
                size = [s.value_lengths().to_numpy(zero_copy_only=False) for s in (x, y)]
                both = _common(x, y).astype(np.float64)
                linked = both >= similarity * (size[0][:, None] + size[1] - both)
                if same.as_py():
                    np.fill_diagonal(linked, False)
                up, down = matrix_components(linked, a, b)
                node, root = np.append(a, b), np.append(up, down)
                yield pa.RecordBatch.from_arrays([pa.array(node[node != root]), pa.array(root[node != root])], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8, bands: int = 24, rows: int = 5, repeats: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``class_id``, ``kept`` and ``row``, a number of the row.

    ``class_id`` is the smallest id in the row's class; exactly one row of each class has ``kept`` true, one
    with that id.  With ``repeats`` a shingle weighs as often as it occurs.  With 24 bands of 5 rows two texts
    of similarity 0.8 miss each other with a probability of 0.00007.

    Null, empty and white-space texts are alike to nothing, so each is a class of its own.  Texts shorter than a
    shingle are compared whole.  Repeated rows and ids are rows like any others.  A null id sorts after
    all others.  Other columns are ignored whatever their names; an empty table gives an empty result.
    """
    base = stored(_sketches(docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")),
                            words, bands, rows, repeats).withColumn("row", F.monotonically_increasing_id()), "sketches")
    first = F.struct(F.col("__id").isNull().alias("n"), F.col("__id").alias("i"), F.col("row").alias("r"))
    texts = stored(base.where("digest is not null").groupBy("digest").agg(
        F.min(first).alias("first"), F.min_by("bands", first).alias("bands")), "texts")
    met = texts.select(F.col("first.r").alias("a"), F.explode("bands").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = stored(met.join(shared, "bucket"), "buckets")
    central = met.groupBy("a").agg(F.sum("size").alias("meets"))
    leader = (met.join(central, "a").groupBy("bucket")
              .agg(F.max_by("a", F.struct("meets", "a")).alias("b")))
    sets = base.select("row", "shingles")
    pairs = met.join(leader, "bucket").where("a <> b").select("a", "b").distinct()
    links = stored(_similar(pairs, sets, similarity), "links")
    groups = connected_components(links)
    # What the central texts left apart.
    held = (met.join(groups.withColumnRenamed("node", "a"), "a", "left")
            .select("bucket", "size", "a", F.coalesce("component", "a").alias("component")))
    apart = (held.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                         F.first("size").alias("size"))
             .where("x <> y and size > 2").select("bucket"))
    more = stored(_links_in_full(met.join(apart, "bucket", "left_semi"), sets, similarity), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    member = (texts.select("digest", "first").join(groups, F.col("first.r") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "first.r")))
    best = member.groupBy("component").agg(F.min("first").alias("best"))
    classes = member.join(best, "component").select("digest", "best")
    out = base.select("__id", "row", "digest").join(classes, "digest", "left")
    return out.select(F.col("__id").alias(id_col),
                      F.when(F.col("best").isNull(), F.col("__id")).otherwise(F.col("best.i")).alias("class_id"),
                      (F.col("best").isNull() | (F.col("best.r") == F.col("row"))).alias("kept"), "row")
