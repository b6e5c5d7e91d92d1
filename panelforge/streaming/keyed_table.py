"""A table of one current row per key, updated exactly once by each batch of a stream.

A batch writes the rows of its keys into a folder of their own, spread over buckets of keys, and then a commit
record that names every folder in use.  Whenever ``fanout`` folders of one level have gathered, they are
compacted into one of the next level, so their number grows with the logarithm of the batches and each row is
rewritten as rarely.  A stopped batch leaves no commit record and is simply written again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = "batch long, buckets int, schema string, runs array<struct<name: string, level: int>>"


class KeyedTable:
    """The table at ``root``, keyed by the column ``key``; one writer at a time.

    ``buckets`` (by default the session's number of shuffle partitions) holds for the table's whole life.
    A DataFrame read from the table stays readable until the second update after it.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int | None = None, fanout: int = 4):
        self.spark, self.root, self.key, self.fanout = spark, root.rstrip("/"), key, fanout
        last = self._last_commit()
        self.batch = last["batch"] if last else -1
        self.buckets = last["buckets"] if last else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs = [(r["name"], r["level"]) for r in last["runs"]] if last else []
        self.schema = T.StructType.fromJson(json.loads(last["schema"])) if last else None
        self._own: set[str] = set()  # folders that this object wrote
        self._replaced: list[str] = []

    def _last_commit(self):
        try:
            return self.spark.read.schema(_COMMIT).json(f"{self.root}/commits/*").orderBy(F.desc("batch")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed(self, batch_id: int) -> bool:
        return batch_id <= self.batch

    def _write(self, rows: DataFrame, batch_id: int) -> str:
        # Names sort by batch, so the newest version of a row is in the folder with the greatest name.
        name = f"b{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        (rows.withColumn("_bucket", bucket).repartition(self.buckets, "_bucket")
         .write.partitionBy("_bucket").option("compression", "zstd").parquet(f"{self.root}/data/_run={name}"))
        self._own.add(f"{self.root}/data/_run={name}")
        return name

    def _read(self, names: list[str], keys: DataFrame | None = None) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("_run", T.StringType()), T.StructField("_bucket", T.IntegerType())])
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(
            *[f"{self.root}/data/_run={n}" for n in names])
        if keys is not None:
            keys = keys.select(self.key).distinct()
            hit = keys.select(F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("b")).distinct().collect()
            rows = rows.where(F.col("_bucket").isin([r["b"] for r in hit])).join(keys, self.key, "left_semi")
        if len(names) > 1:
            newest = Window.partitionBy(self.key).orderBy(F.desc("_run"))
            rows = rows.withColumn("_age", F.row_number().over(newest)).where("_age = 1").drop("_age")
        return rows.drop("_run", "_bucket")

    def read(self) -> DataFrame | None:
        """The current row of every key; None before the first update."""
        return self._read([name for name, _ in self.runs]) if self.runs else None

    def lookup(self, keys: DataFrame) -> DataFrame | None:
        """The current rows of the keys in ``keys``; only their buckets are read."""
        return self._read([name for name, _ in self.runs], keys) if self.runs else None

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of the keys in ``rows``, one each; nothing if the batch is already in the table."""
        if self.committed(batch_id):
            return
        self.schema = self.schema or rows.schema
        runs, replaced = [*self.runs, (self._write(rows, batch_id), 0)], []
        while len(runs) >= self.fanout and len({level for _, level in runs[-self.fanout:]}) == 1:
            merged = [name for name, _ in runs[-self.fanout:]]
            level = runs[-1][1] + 1
            runs[-self.fanout:] = [(self._write(self._read(merged), batch_id), level)]
            replaced += [f"{self.root}/data/_run={name}" for name in merged]
        commit = f"{self.root}/commits/{batch_id}-{uuid.uuid4().hex[:12]}"
        self.spark.createDataFrame([(batch_id, self.buckets, self.schema.json(), runs)], _COMMIT).coalesce(1).write.json(commit)
        self.batch, self.runs = batch_id, runs
        for path in self._replaced:
            self._remove(path)
        self._replaced = [*replaced, commit]
        self._own.add(commit)

    def _remove(self, path: str) -> None:
        """Remove a replaced folder that this object wrote; those of earlier runs stay."""
        if path in self._own:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._own.discard(path)
