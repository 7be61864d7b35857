"""Intermediate tables of one run, in the folder that all executors share.

Writing a table cuts the lineage of a long plan: after an executor is lost, Spark rereads the
table instead of computing it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import work_root


class Scratch:
    """A new folder under the session's work root; tables in it can be dropped when used up."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
        self.made: set[str] = set()

    def save(self, table: DataFrame, name: str) -> DataFrame:
        """Write `table` and return it as read back."""
        path = f"{self.folder}/{name}"
        table.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote."""
        jvm = self.spark.sparkContext._jvm
        for name in self.made & set(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.made.remove(name)
