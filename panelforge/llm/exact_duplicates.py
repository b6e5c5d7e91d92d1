"""Texts that are equal but for white space, by Grace hash deduplication.

Records are dealt to buckets by a hash of their text, and again to more and more of them until every bucket fits
in memory.  Spark's shuffle files are the spill files, so a lost executor costs no more than its buckets.  Within a
bucket, a hash table with open addressing (Python's own) compares the complete texts.

Copies are merged before they travel: every slice of the input sends a text once, with all rows that hold it.
A text that still fills a bucket by itself, which no hash can split, is dealt over several buckets and their
results are merged once more in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from panelforge.llm.arrow_text import text_slices
from panelforge.session import stored

#: Deleted before texts are compared.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text read at once.
SLICE_BYTES = 4 << 20
#: Bytes of records that one bucket may hold.
BUCKET_BYTES = 32 << 20


def _merged(records: Iterator[tuple]) -> dict[bytes, list]:
    """The members of each distinct text, whole texts being compared."""
    table: dict[bytes, list] = {}
    for content, members in records:
        if (known := table.get(content)) is None:
            table[content] = list(members)
        else:
            known.extend(members)
    return table


def _collapsed(docs: DataFrame, id_col: str, text_col: str, slice_bytes: int) -> DataFrame:
    """One record per distinct text of each slice, with its members: row, id, length and number of rows."""
    member = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("length", T.LongType()), T.StructField("n", T.LongType())])
    schema = T.StructType([T.StructField("digest", T.StringType()), T.StructField("content", T.BinaryType()),
                           T.StructField("members", T.ArrayType(member))])
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, texts in text_slices(batch.column(2), slice_bytes):
                lengths = pc.utf8_length(texts).to_pylist()
                contents = (t.translate(None, WHITE_SPACE) for t in texts.cast(pa.large_binary()).to_pylist())
                members = ([{"row": r, "id": i, "length": n, "n": 1}] for r, i, n in
                           zip(rows[first:first + len(texts)], ids[first:first + len(texts)], lengths, strict=True))
                found = _merged(zip(contents, members, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hashlib.sha256(c).hexdigest() for c in found]), pa.array(found, pa.binary()),
                     pa.array(found.values(), fields.field("members").type)], schema=fields)

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("__id"),
                       F.col(text_col).alias("__text")).mapInArrow(run, schema)


def _buckets(records: DataFrame, bucket_bytes: int) -> int:
    """How many buckets it takes until none holds too much, unless it holds a single text."""
    total = records.agg(F.sum("size")).first()[0] or 0
    n = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // bucket_bytes + 1)
    while True:
        sizes = records.groupBy(F.pmod(F.hash("digest", "part"), F.lit(n))).agg(
            F.sum("size").alias("size"), F.min("digest").alias("a"), F.max("digest").alias("b"))
        if n > 1 << 20 or not (sizes.agg(F.max(F.when(F.col("a") < F.col("b"), F.col("size")))).first()[0] or 0) > bucket_bytes:
            return n
        n *= 2


def _resolved(records: DataFrame, bucket_bytes: int) -> DataFrame:
    """One row per member of ``records``: its ``row`` and ``id``, the ``keep`` member, ``group_size`` and ``digest``."""
    size = F.octet_length("content") + 64 * F.size("members")
    records = stored(records.withColumn("size", size.cast("long")), "dedup-records")
    # Texts that alone exceed a bucket; half as many parts as records make sure that each pass merges some.
    heavy = stored(records.groupBy("digest").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
                   .where((F.col("size") > bucket_bytes) & (F.col("n") > 3))
                   .select("digest", F.least(F.ceil(F.col("size") / bucket_bytes), F.floor(F.col("n") / 2)).alias("parts")),
                   "dedup-heavy")
    dealt = records.join(heavy, "digest", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64(F.col("members")[0]["row"]), "parts"), F.lit(-1)))
    fields = to_arrow_schema(T.StructType([records.schema[c] for c in ("digest", "content", "members")]))
    n = _buckets(dealt.select("digest", "part", "size"), bucket_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, heavy = {}, set()

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for digest, content, members, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    digests[content] = digest
                    if part >= 0:
                        heavy.add(content)
                    yield content, members

        found = list(_merged(rows()).items())
        for at in range(0, len(found), 1000):
            some = found[at:at + 1000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([digests[c] for c, _ in some], pa.string()),
                 pa.array([c if c in heavy else None for c, _ in some], pa.binary()),  # only these are merged again
                 pa.array([m for _, m in some], fields.field("members").type)], schema=fields)

    groups = dealt.select("digest", "content", "members", "part").repartition(n, "digest", "part").mapInArrow(
        run, T.StructType([records.schema[c] for c in ("digest", "content", "members")]))
    # The best member comes first in this order: longest text, smallest id (nulls last), first row.
    order = F.array_min(F.transform("members", lambda m: F.struct(
        (-m["length"]).alias("short"), m["id"].isNull().alias("no_id"), m["id"].alias("id"), m["row"].alias("row"))))
    groups = stored(groups.withColumn("keep", order).withColumn(
        "group_size", F.aggregate("members", F.lit(0).cast("long"), lambda s, m: s + m["n"])), "dedup-groups")
    final = groups.where("content is null")
    if not heavy.isEmpty():
        partial = groups.where("content is not null")
        best = F.struct(F.col("keep.row").alias("row"), F.col("keep.id").alias("id"), (-F.col("keep.short")).alias("length"),
                        F.col("group_size").alias("n"))
        above = _resolved(partial.select("digest", "content", F.array(best).alias("members")), bucket_bytes)
        above = above.select(F.col("row").alias("at"), "keep", "group_size")
        final = final.select("digest", "members", "keep", "group_size").union(
            partial.select("digest", "members", F.col("keep.row").alias("at")).join(above, "at")
            .select("digest", "members", "keep", "group_size"))
    return final.select("digest", "keep", "group_size", F.explode("members").alias("m")).select(
        "m.row", "m.id", "keep", "group_size", "digest")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = SLICE_BYTES,
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without ASCII white space; a null text counts as empty, and all empty
    texts are equal.  Of equal texts the one with the most characters stays, then the one with the smallest id (a
    null id last), then the first of repeated rows, so that exactly one row per group is ``kept``.  ``text_sha256``
    is the digest of the text without white space.  Other columns are ignored whatever their names; an empty table
    gives an empty result.
    """
    rows = _resolved(_collapsed(docs, id_col, text_col, slice_bytes), bucket_bytes)
    return rows.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
                       (F.col("row") == F.col("keep.row")).alias("kept"), F.col("digest").alias("text_sha256"))
