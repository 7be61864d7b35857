"""Checks of page-table extraction, the keyed history upsert and the snapshot stream."""

import datetime
import os
import tempfile

from panelkit.operators.stages import RobustScaler
from panelkit.streaming import snapshots

# Made-up bulletin pages in the two table layouts, for the tests only.
WITH_THEAD = (
    "<html><body><p>intro</p><table><thead><tr><th>old</th></tr>"
    "<tr><th>State</th><th> Cases </th></tr></thead><tbody>"
    "<tr><td>Alpha &amp; Beta</td><td>1,200</td></tr>"
    "<tr><td>Gamma#</td><td>&nbsp;7 </td></tr>"
    "<tr><td>Total</td><td colspan=1>-</td></tr><tr><td colspan=2>note</td></tr>"
    "<tr><td colspan=2>&nbsp;</td></tr></tbody></table>"
    "<table><tbody><tr><td>second table</td></tr></tbody></table></body></html>")
NO_THEAD = (
    "<html><body><table><tbody><tr><td>State</td><td>Cases</td></tr>"
    "<tr><td colspan=2>as of 08:00</td></tr>"
    "<tr><td>Delta</td><td>3</td></tr><tr><td>Eps <b>ilon</b></td><td>4</td></tr>"
    "</tbody></table></body></html>")


def test_robust_scaler_interpolates_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,)], "x double")
    model = RobustScaler(["x"]).fit(df)
    assert model.getOrDefault("centers") == [3.0]
    assert model.getOrDefault("scales") == [3.5]


def test_stream_job_reads_parts_that_arrive_later(spark, sf001, tmp_path):
    snapshots_table = spark.read.parquet(os.path.join(sf001, "bulletin_snapshots.parquet"))
    folder = str(tmp_path / "bulletin_snapshots.parquet")
    spark.read.parquet(os.path.join(sf001, "state_coordinates.parquet")).write.parquet(
        str(tmp_path / "state_coordinates.parquet"))
    halves = [snapshots_table.where(f"hash(file_name) % 2 {sign} 0") for sign in ("=", "<>")]
    halves[0].write.parquet(folder)
    assert snapshots.stream_snapshots_job(spark, str(tmp_path)).count() == halves[0].count()
    halves[1].write.mode("append").parquet(folder)
    assert snapshots.stream_snapshots_job(spark, str(tmp_path)).count() == snapshots_table.count()
