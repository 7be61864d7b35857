"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan `<data_dir>/<name>.parquet`, optionally pruned to `columns`."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_with_position(spark: SparkSession, data_dir: str, name: str,
                       position: str = "_pos") -> DataFrame:
    """Scan a small dimension table and number its rows in file order.

    Only for bounded dimension files, whose few rows arrive as one split so that
    `monotonically_increasing_id` follows the file order.
    """
    df = read_table(spark, data_dir, name)
    return df.withColumn(position, F.monotonically_increasing_id())


BOM = "\ufeff"


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Scan CSV files with a header row.

    Quoted fields may hold commas and line breaks; an empty field is missing.
    Without `schema` the column types are inferred (one extra pass over the
    files). A UTF-8 byte-order mark, which spreadsheet exports often add, is
    dropped from the first column name.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("encoding", "UTF-8"))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first is not None and first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at `path` with `df`, header included.

    The output is a folder of part files written in parallel, as Spark writes
    every format; readers take the folder as one table.
    """
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
