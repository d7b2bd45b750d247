"""Session-level helpers: shared scratch storage and default parallelism.

Jobs that must cut lineage (key assignment over a range layout, staged
model tables, stream progress) store data under the checkpoint folder the
session names in ``spark.checkpoint.dir``. On a cluster that folder has to be
shared storage; a machine-local temporary folder is only used when the session
runs in local mode and names no folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession


PARALLEL_JOBS = 8
#: Whole order lines that one task sorts at most, about; they take some 500 bytes each.
ROWS_PER_TASK = 500_000
T_ = TypeVar("T_")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on storage shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/quarry/{label}-{uuid.uuid4().hex[:12]}"


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for distributed key assignment: the session's shuffle width."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def buckets_for(df: DataFrame) -> int:
    """Buckets for the rows of ``df``: the session's width, or more, so that one task's share stops growing."""
    return max(default_buckets(df.sparkSession), -(-df.count() // ROWS_PER_TASK))


def materialize(df: DataFrame, label: str, cluster_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage so that later steps read stored values instead of
    re-running the plan, and so that a lost executor only costs a re-read.
    With ``cluster_by`` the files are range-partitioned and sorted on those
    columns.
    """
    return materialize_at(df, scratch_path(df.sparkSession, label), cluster_by)


def materialize_at(df: DataFrame, path: str, cluster_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """:func:`materialize` into a given new folder; reads back with the known schema."""
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder this job wrote; False if the file system cannot rename it.

    On HDFS and local disks a rename is a metadata change, so a checked
    table is published without copying its data.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return False
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(conf)
    if fs.getUri() != dst.getFileSystem(conf).getUri():
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def in_parallel(tasks: dict[str, Callable[[], T_]]) -> dict[str, T_]:
    """Run independent Spark jobs from concurrent driver threads; their results by name.

    Each task submits its own jobs; the scheduler runs their stages side by
    side, so small tables do not leave the cluster idle while they wait in
    line. An error in any task is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(PARALLEL_JOBS, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
