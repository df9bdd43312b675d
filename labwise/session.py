"""Session settings the library relies on, and the shared work folder.

Every job calls :func:`configure` first: timestamps are read and written in
UTC, code page 1256 is an accepted charset for ``decode``/``encode``, and AQE
re-plans joins and skewed partitions at run time.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # windows-1256 is outside Spark's default charset list.
    "spark.sql.legacy.javaCharsets": "true",
    # A repeated key doesn't make a JSON text invalid; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows dealt by visit can be joined by visit and further columns without being dealt anew.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A task writes so many parts of a table side by side; one after the other, it would have to sort its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "100",
}


# So many rows of a wide table a task can sort without putting some of them aside on disk.
ROWS_PER_TASK = 500_000


# So many rows with a whole text each are handed to Python at a time.
TEXTS_PER_BATCH = 1000


def configure(spark: SparkSession) -> SparkSession:
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "labwise", partitions: int = 8) -> SparkSession:
    """A session for command-line runs and tests; clusters bring their own."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Among how many tasks to deal ``rows``: their number grows with the rows, so that no task's share does."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))


def small_batches(spark: SparkSession) -> None:
    """From now on hand rows to Python in small batches: both sides hold a batch in memory, with all its texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXTS_PER_BATCH:
        spark.conf.set(key, str(TEXTS_PER_BATCH))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Clusters name it; only where it is unset (a test on one machine) a fresh
    temporary folder is created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="labwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/labwise-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and continue from there.

    Cuts lineage like a checkpoint, survives the loss of executors, and computes the
    rows a single time.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
