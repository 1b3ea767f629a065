"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "payscope") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session with the cluster's own settings instead;
    every function in this package works on any session.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, stream checkpoints or saved models
    place them under this folder so that every executor can read them.  The
    setting must be present; it is never replaced by a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder and return it."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where several operators that each read their input more than once
    are stacked: without it the plan, and the work, grow with every layer.
    The checkpoint survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, the shuffle files of an action are removed when it ends.

    Otherwise they stay until the driver happens to collect its garbage.  For jobs of many
    steps that each materialize their result: no later step reads an earlier one's shuffles.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system, local or shared."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def publish(spark: SparkSession, write, final: str) -> None:
    """Write a folder under a private name, then rename it to ``final`` in one step.

    Jobs that share a folder (the same model trained by two jobs at once)
    never see a half-written one: the first rename wins, and a job that loses
    the race removes only the private folder it wrote itself.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    private = f"{final}.part-{uuid.uuid4().hex[:12]}"
    write(private)
    src, dst = jvm.org.apache.hadoop.fs.Path(private), jvm.org.apache.hadoop.fs.Path(final)
    fs = src.getFileSystem(conf)
    if fs.exists(dst) or not fs.rename(src, dst):
        fs.delete(src, True)


def side_by_side(spark: SparkSession, job: Callable, items: Iterable, parallelism: int = 4) -> list:
    """``job`` of each item, several at a time.

    Small iterative fits leave most of a cluster idle, so independent ones run from
    threads of the driver program; each submits its own Spark jobs.
    """
    with ThreadPool(parallelism) as pool:
        return pool.map(inheritable_thread_target(spark)(job), list(items), chunksize=1)
