"""Similarity self-join of vectors in epsilon grid order.

Unit vectors with a cosine of at least ``c`` lie within ``sqrt(2 - 2c)`` of each other.  Vectors
are projected on a few leading principal directions, which never lengthens a distance, and sorted by
the cells of a grid of that width.  The sorted sequence is cut into blocks; only blocks whose boxes
come near enough are joined, and each pair of blocks is halved again and again, skipping intervals
that are provably apart, before cosines are computed in double precision.

Equal vectors of one label take part once.  A pair of blocks returns link counts and the local
component of each vector, never the links, so a dense cluster costs arithmetic but no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components, matrix_components
from panelforge.session import stored

#: Vectors in a block, and in an interval that is compared at once.
BLOCK, LEAF = 1024, 128
#: Vectors that the principal directions are fitted on; they steer what is skipped, never the result.
DIRECTIONS_SAMPLE = 5_000


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _principal(vectors: DataFrame, width: int, directions: int) -> np.ndarray:
    sample = vectors.orderBy(F.xxhash64("v"), "v").limit(DIRECTIONS_SAMPLE).select("v").toArrow().column("v").combine_chunks()
    if not len(sample):
        return np.eye(width, directions)
    x = _unit(_matrix(sample, width))
    return np.linalg.eigh(np.cov(x, rowvar=False, bias=True).reshape(width, width))[1][:, ::-1][:, :directions]


def _blocks(vectors: DataFrame, width: int, axes: np.ndarray, reach: float) -> DataFrame:
    """Runs of the grid order, each with its box: ``kind``, ``low``, ``high``, ``rows``, ``copies``, ``data``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = _unit(_matrix(b.column(3), width)) @ axes
            flat = pa.FixedSizeListArray.from_arrays(pa.array(at.ravel()), at.shape[1]).cast(pa.list_(pa.float64()))
            cells = pa.FixedSizeListArray.from_arrays(
                pa.array(np.floor(at / reach).astype(np.int64).ravel()), at.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*b.columns, flat, cells], ["kind", "row", "copies", "v", "at", "cells"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in _then_none(batches):
            new = None if b is None else pa.Table.from_batches([b])
            held = new if held is None else held if new is None else pa.concat_tables([held, new])
            while held is not None and len(held):
                kinds = held.column("kind").combine_chunks().to_numpy(zero_copy_only=False)[:BLOCK]
                n = int((kinds == kinds[0]).cumprod().sum())  # a block has one kind
                if b is not None and n == len(held):
                    break
                part = held.slice(0, n).combine_chunks().to_batches()[0]
                held = held.slice(n)
                at = _matrix(part.column(4), axes.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(kinds[0])]), pa.array([at.min(0).tolist()]), pa.array([at.max(0).tolist()]),
                     *[pa.array([x.tobytes()]) for x in (part.column(1).to_numpy(), part.column(2).to_numpy(),
                                                        at, _matrix(part.column(3), width).astype(kind))]],
                    ["kind", "low", "high", "rows", "copies", "at", "data"])

    kind = np.float32 if "float" in vectors.schema["v"].dataType.simpleString() else np.float64
    v = vectors.schema["v"].dataType.simpleString()
    placed = vectors.select("kind", "row", "copies", "v").mapInArrow(
        place, f"kind long, row long, copies long, v {v}, at array<double>, cells array<long>")
    order = ["kind", "cells", "row"]
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, "kind long, low array<double>, high array<double>, rows binary, copies binary, at binary, data binary")
        .withColumn("block", F.monotonically_increasing_id()))


def _then_none(batches):
    yield from batches
    yield None


def _join(x, y, same: bool, reach: float, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, numbers of links and component of each, for intervals of two blocks."""
    todo = [(0, len(x[0]), 0, len(y[0]))]
    while todo:
        a, b, c, d = todo.pop()
        if a == b or c == d or same and c < a:  # the mirror image is compared
            continue
        p, q = x[2][a:b], y[2][c:d]
        gap = np.maximum(np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)), 0)
        if gap @ gap > reach * reach:
            continue
        if max(b - a, d - c) > LEAF:
            m, n = (a + b) // 2, (c + d) // 2
            todo += [(a, m, c, n), (a, m, n, d), (m, b, c, n), (m, b, n, d)]
            continue
        linked = (x[3][a:b] @ y[3][c:d].T) / (x[4][a:b, None] * y[4][c:d]) >= cosine
        mirror = same and a == c
        if mirror:
            np.fill_diagonal(linked, False)
        if linked.any():
            up, down = matrix_components(linked, x[0][a:b], y[0][c:d])
            yield x[0][a:b], linked @ y[1][c:d], up
            if not mirror:
                yield y[0][c:d], x[1][a:b] @ linked, down


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = 0.98, directions: int = 4) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their labels are equal and their cosine is at least ``cosine``; ``n_links`` counts the
    rows linked directly, ``component_id`` is the smallest id that links lead to, and ``kept`` marks the rows
    with that id.

    Vectors that are null or zero or hold null or non-finite components, and those without a label, are linked with
    nothing, nor are vectors of different lengths.  Repeated rows and ids are rows like any others.  Other columns
    are ignored whatever their names; an empty table gives an empty result.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)) * (1 + 1e-9) + 1e-9)
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    fit = F.expr("label is not null and size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('inf'))"
                 " and exists(v, x -> x <> 0)")
    usable = rows.where(fit)
    distinct = (usable.groupBy("label", "v").agg(F.min("row").alias("row"), F.min("id").alias("first"),
                                                 F.count(F.lit(1)).alias("copies"))
                .withColumn("kind", F.xxhash64("label", F.size("v"))))
    distinct = stored(distinct, "vectors")
    width = distinct.agg(F.max(F.size("v"))).first()[0] or 1
    axes = _principal(distinct, width, min(directions, width))
    blocks = stored(_blocks(distinct, width, axes, reach), "blocks")
    # Blocks meet in the cells of the first direction; a pair counts in the first cell that both reach.
    box = blocks.select("kind", "low", "high", "block", F.floor(F.col("low")[0] / reach).alias("from"),
                        F.floor(F.col("high")[0] / reach).alias("to"))
    x = box.select(*[F.col(c).alias(f"{c}_x") for c in box.columns], F.explode(F.sequence("from", "to")).alias("cell"))
    y = box.select(*[F.col(c).alias(f"{c}_y") for c in box.columns],
                   F.explode(F.sequence(F.col("from") - 1, F.col("to") + 1)).alias("cell"))
    gap = ("aggregate(transform(sequence(0, size(low_x) - 1), i -> greatest(low_x[i] - high_y[i], low_y[i] - high_x[i],"
           " 0D)), 0D, (s, g) -> s + g * g)")
    near = (x.join(y, (x.kind_x == y.kind_y) & (x.cell == y.cell)).where("block_x <= block_y")
            .where(x.cell == F.greatest(F.col("from_x"), F.col("from_y") - 1))
            .where(F.expr(gap) <= reach * reach).select("block_x", "block_y"))
    parts = ["rows", "copies", "at", "data"]
    pairs = (near.join(blocks.select(F.col("block").alias("block_x"), *[F.col(c).alias(f"{c}_x") for c in parts]), "block_x")
             .join(blocks.select(F.col("block").alias("block_y"), *[F.col(c).alias(f"{c}_y") for c in parts]), "block_y"))
    single = "array<float>" in distinct.schema["v"].dataType.simpleString()
    m = axes.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows, copies, at, data):
            data = np.frombuffer(data, np.float32 if single else np.float64).reshape(-1, width).astype(np.float64)
            return (np.frombuffer(rows, np.int64), np.frombuffer(copies, np.int64), np.frombuffer(at).reshape(-1, m),
                    data, np.linalg.norm(data, axis=1))

        for b in batches:
            for a, c, *data in zip(*b.columns, strict=True):
                data = [v.as_py() for v in data]
                for found in _join(block(*data[:4]), block(*data[4:]), a == c, reach, cosine):
                    hit = found[1] > 0
                    yield pa.RecordBatch.from_arrays([pa.array(v[hit]) for v in found], ["row", "links", "root"])

    columns = ["block_x", "block_y", *[f"{c}_x" for c in parts], *[f"{c}_y" for c in parts]]
    found = stored(pairs.select(*columns).mapInArrow(run, "row long, links long, root long"), "links")
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    member = (distinct.select("label", "v", "row", "first", "copies").join(links, "row", "left")
              .join(groups.withColumnRenamed("node", "row"), "row", "left")
              .withColumn("component", F.coalesce("component", "row")))
    first = member.groupBy("component").agg(F.min("first").alias("component_id"))
    member = member.join(first, "component").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = usable.join(member, ["label", "v"]).select("id", "n_links", "component_id").union(
        rows.where(~F.coalesce(fit, F.lit(False))).select("id", F.lit(0).cast("long"), "id"))
    return out.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
