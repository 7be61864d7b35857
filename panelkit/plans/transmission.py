"""Transmission clusters: patients joined by who is suspected to have infected whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.graphs import connected_components
from panelkit.sources.bulletins import clean_line_list_job


def transmission_clusters(patients: DataFrame, id_column: str = "p_id",
                          contact_column: str = "suspected_contacted_patient") -> DataFrame:
    """One row per patient: the id, cluster_id (the smallest id of the cluster) and cluster_size.

    A contact that names no patient of the table, or the patient themselves, links nothing. Patients
    without links are clusters of one.
    """
    ids = patients.select(F.col(id_column).alias("b"))
    links = patients.select(F.col(id_column).alias("a"), F.col(contact_column).alias("b")) \
        .filter("a <> b").join(ids, "b", "left_semi")
    groups = connected_components(links)
    rows = patients.select(F.col(id_column).alias("node")).join(groups, "node", "left").select(
        F.col("node").alias(id_column), F.coalesce("component", "node").alias("cluster_id"))
    return rows.join(rows.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")), "cluster_id") \
        .select(id_column, "cluster_id", "cluster_size")


def transmission_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the cleaned line list."""
    return transmission_clusters(clean_line_list_job(spark, data_dir))


# DuckDB SQL for the same result: all patients reachable over links in either direction.
TRANSMISSION_CLUSTERS_SQL = """
WITH RECURSIVE patients AS (
    SELECT 'P' || patient_number AS p_id,
           nullif(nullif(contracted_from_which_patient_suspected, '-'), '') AS contact
    FROM case_line_list
    WHERE detected_state NOT IN ('-', '')),
links AS (
    SELECT p.p_id AS a, q.p_id AS b FROM patients p JOIN patients q ON p.contact = q.p_id AND p.p_id <> q.p_id),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT p_id AS start, p_id AS node FROM patients
    UNION
    SELECT r.start, e.b FROM reached r JOIN both_ways e ON e.a = r.node)
SELECT start AS p_id, min(node) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY start
"""
