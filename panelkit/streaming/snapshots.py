"""Keep the bulletin history current as snapshot files arrive.

A Structured Streaming query reads the snapshot files, applies the same
row-wise reconciliation as the batch consolidation, geocodes each micro-batch
against the static coordinate table (a stream-static broadcast join) and appends
to the date-partitioned history through the file sink. The sink's commit log and
the query checkpoint make every input row land exactly once, also when the query
is stopped and restarted: a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.bulletins import (HISTORY_COLUMNS, consolidate, history_path,
                                        read_history)
from panelkit.sources.stages import is_folder
from panelkit.sources.tables import read_table, table_path

FILES_PER_TRIGGER = 16


def start_history_stream(spark: SparkSession, folder: str, pattern: str, lookup: DataFrame,
                         sink: str, checkpoint: str, available_now: bool = True,
                         files_per_trigger: int = FILES_PER_TRIGGER):
    """Start the stream from snapshot files in `folder` named like `pattern`.

    New files dropped into the folder under a matching name are picked up by
    later triggers. The schema is taken from the files already present, so later
    files must use the same column set. With `available_now` the query processes
    what is there in bounded micro-batches and stops; otherwise it keeps running.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))
    rows = consolidate(stream, lookup).select(*HISTORY_COLUMNS)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("date"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start(sink)


def stream_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the snapshot table until caught up; return the history.

    When the table is a folder, part files that arrive there later are read by the next run. A
    single file is complete as it is, since a stream reads each file once.
    """
    base = history_path(spark, "snapshot_stream", data_dir)
    table = table_path(data_dir, "bulletin_snapshots")
    source = (table, "*.parquet") if is_folder(spark, table) else (data_dir, table.rsplit("/", 1)[-1])
    query = start_history_stream(spark, *source, read_table(spark, data_dir, "state_coordinates"),
                                 f"{base}/history", f"{base}/checkpoint")
    query.awaitTermination()
    return read_history(spark, f"{base}/history").select(*HISTORY_COLUMNS)
