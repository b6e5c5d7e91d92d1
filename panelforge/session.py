"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs that write intermediate tables, checkpoints or run outputs put them
under the folder the cluster names in ``spark.checkpoint.dir``.  Only when
that setting is absent and Spark runs in local mode does the library pick a
fresh temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "panelforge.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "panelforge",
                  memory: str | None = None) -> SparkSession:
    """A local session with AQE on, the UI off and UTC time."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if memory:
        b = b.config("spark.driver.memory", memory)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the master is local, a new temporary folder is
    created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="panelforge-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``panelforge.output.dir`` or under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/panelforge-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``; nothing is ever reused."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Every later use sees the same rows in the same files: a lost executor costs a
    re-read, and two uses of a sampled or randomly partitioned table cannot disagree.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/panelforge-tables/{job}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
