"""Stage tables: materialise an intermediate result once and reuse it.

A stage is a Parquet folder under the session's work root. It counts as present
only when its `_SUCCESS` marker exists, so a write cut short by a lost executor or
driver is rebuilt rather than read half-written. Writing a stage also cuts the
lineage of long plans.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import work_root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the cluster file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when `path` is a folder, such as a table of part files."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


class ScratchTable:
    """A table written once under the work root, to be dropped by the job that wrote it."""

    def __init__(self, table: DataFrame, name: str) -> None:
        self.spark = table.sparkSession
        self.path = f"{work_root(self.spark)}/scratch/{name}-{uuid.uuid4().hex}"
        table.write.parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def drop(self) -> None:
        fs, hpath = _hadoop_path(self.spark, self.path)
        fs.delete(hpath, True)


def stage_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """Folder of stage `name`, keyed by the inputs it was built from."""
    key = hashlib.sha1("\x1f".join(inputs).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/stages/{name}-{key}"


def cached_stage(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                 refresh: bool = False, partition_by: list[str] | None = None
                 ) -> DataFrame:
    """Return the stage at `path`, building and writing it first when needed."""
    if refresh or not path_exists(spark, f"{path}/_SUCCESS"):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)
