"""Session construction and the shared scratch area for lineage cuts and staged writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "ludoframe", **conf) -> SparkSession:
    """A session tuned for the catalogue jobs.

    ``shuffle_partitions`` is left to the cluster's own setting unless given: the right number
    follows the data and the cluster, which only the caller knows.

    Adaptive execution stays on so shuffle partitions coalesce at runtime, skewed joins split,
    and small join sides found at runtime switch to broadcast. The web UI stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.driver.memory": "8g",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster this comes from ``spark.checkpoint.dir``; only a local session without one
    gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ludoframe-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder, for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def by_key(df: DataFrame, *columns: str, most: int | None = None) -> DataFrame:
    """The same rows, with all rows that agree in ``columns`` in one task.

    The number of tasks is the session's own. Adaptive execution would merge small shuffle partitions until there is
    one for each core, so that the memory of a task would grow with the table. With ``most``, a larger table gets more
    tasks, of about ``most`` rows each; its rows are counted for that, so it should be cheap to read.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if most:
        tasks = max(tasks, -(-df.count() // most))
    return df.repartition(tasks, *columns)


def file_system(spark: SparkSession, path: str):
    """The file system that ``path`` belongs to, and the path as that file system takes it.

    A path without a scheme belongs to the cluster's default file system, not to the driver's disk.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


class WorkTables:
    """Intermediate tables of one run, written under the shared checkpoint folder.

    Writing a step's result cuts its lineage: an executor lost later costs only a read of the
    table, and Spark knows the table's size when it plans the joins that follow.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, scratch_path(spark, job)
        self.written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{len(self.written)}-{name}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.written.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables this object wrote, once nothing reads them any more."""
        for table, path in self.written:
            if any(table is t for t in tables):
                fs, p = file_system(self.spark, path)
                fs.delete(p, True)
