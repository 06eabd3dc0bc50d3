"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LARGEST_METHOD = "spark.sql.codegen.hugeMethodLimit"
# Settings that bound what one task reads and sorts, and the size of stored tables.
TASK_SIZES = (FIRST_PARTITIONS, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "spark.sql.parquet.compression.codec")

# Settings every job here is planned for.  Adaptive execution re-plans joins at
# runtime (a side measured below the broadcast threshold is broadcast, bigger
# ones stay sort-merge) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lets joins on (key, source, block) reuse the (source, block) partitioning
    # of the big table instead of shuffling it again.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Exchanges start with many partitions, which adaptive execution merges to a good
    # size, so that a task reads no more when the tables grow.
    FIRST_PARTITIONS: "1000",
    # Wide rows take many times their compressed size in memory: tasks this small sort them without spilling.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    # The JVM never compiles longer methods, which parsing many columns at once would give.
    LARGEST_METHOD: "8000",
}


def build_session(master: str = "local[*]", app: str = "panelforge",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    On a cluster, pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` so one shuffle partition holds ~128-256 MB.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a shared file
    system or object store).  Only a local-mode session without the setting
    gets a fresh folder of its own.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local_dir = tempfile.mkdtemp(prefix="panelforge-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local_dir)
    spark.sparkContext.setCheckpointDir(local_dir)
    return spark.sparkContext.getCheckpointDir() or local_dir


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, inside the shared folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Cuts the lineage: a lost executor costs a read, not a recomputation, and
    the stages that follow all see the same rows.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
