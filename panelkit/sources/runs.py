"""Run records: fold metrics and parameters of training runs.

Runs are append-only Parquet tables partitioned by model, so a new run never
rewrites old ones, and "the latest run" is a query, not a mutable pointer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.relational import latest_per_group, median_fold
from panelkit.sources.tables import read_table

RUN_COLUMNS = ["run_id", "model", "started_at", "fold", "train_rmse", "test_rmse",
               "train_mae", "test_mae", "train_r2", "test_r2", "params"]


def append_run(folds: DataFrame, root: str) -> None:
    """Append a run's fold records to the run table at `root`."""
    folds.select(*RUN_COLUMNS).write.mode("append").partitionBy("model").parquet(root)


def latest_runs(folds: DataFrame) -> DataFrame:
    """For each model, the fold records of its most recent run.

    The latest run has the greatest `started_at`, ties broken by the greatest
    `run_id`; a fold record repeated verbatim counts once.
    """
    once = folds.dropDuplicates(["run_id", "fold"])
    return latest_per_group(once, "model", "run_id", "started_at").select(*RUN_COLUMNS)


def latest_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_runs(read_table(spark, data_dir, "run_folds"))


LATEST_RUNS_SQL = """
WITH once AS (SELECT DISTINCT ON (run_id, fold) * FROM run_folds),
best AS (SELECT model, arg_max(run_id, (started_at, run_id)) AS run_id FROM once GROUP BY model)
SELECT o.run_id, o.model, o.started_at, o.fold, o.train_rmse, o.test_rmse, o.train_mae,
       o.test_mae, o.train_r2, o.test_r2, o.params
FROM once o JOIN best b ON o.model = b.model AND o.run_id = b.run_id
"""


def median_fold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the middle fold by test RMSE with its parameters."""
    return median_fold(read_table(spark, data_dir, "run_folds")).select(*RUN_COLUMNS)


MEDIAN_FOLD_SQL = """
WITH once AS (SELECT DISTINCT ON (run_id, fold) * FROM run_folds),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY test_rmse, fold) - 1 AS pos,
           count(*) OVER (PARTITION BY run_id) AS n
    FROM once)
SELECT run_id, model, started_at, fold, train_rmse, test_rmse, train_mae, test_mae,
       train_r2, test_r2, params
FROM ranked WHERE pos = n // 2
"""
