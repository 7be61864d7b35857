import datetime

import pytest
from pyspark.sql import functions as F

from panelkit.operators import impute, series
from panelkit.plans import panel
from panelkit.sources import runs
from tests.oracle import assert_matches

CASES = [
    ("clean_daily_metrics", panel.clean_daily_metrics_job, panel.CLEAN_DAILY_METRICS_SQL),
    ("negative_rows", panel.negative_rows_job, panel.NEGATIVE_ROWS_SQL),
    ("count_decreases", panel.count_decreases_job, panel.COUNT_DECREASES_SQL),
    ("running_max", panel.running_max_job, panel.RUNNING_MAX_SQL),
    ("patch_rows", panel.patch_rows_job, panel.PATCH_ROWS_SQL),
    ("log_trend_series", panel.log_trend_series_job, panel.LOG_TREND_SERIES_SQL),
    ("distinct_regions", panel.distinct_regions_job, panel.DISTINCT_REGIONS_SQL),
    ("top_k_districts", panel.top_k_districts_job, panel.TOP_K_DISTRICTS_SQL),
    ("panel_knn_impute", panel.panel_knn_impute_job, panel.PANEL_KNN_IMPUTE_SQL),
    ("latest_runs", runs.latest_runs_job, runs.LATEST_RUNS_SQL),
    ("median_fold", runs.median_fold_job, runs.MEDIAN_FOLD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, sf01, name, job, sql):
    assert_matches(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_on_odd_rows(spark, odd, name, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def _series(spark, values, key="a"):
    rows = [(key, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, t int, x double")


def _values(df):
    return [r.x for r in df.orderBy("k", "t").collect()]


def test_infer_year_rolls_only_from_december_to_january(spark):
    df = spark.createDataFrame(
        [("a", 0, "31 December"), ("a", 1, "1 January"),
         ("b", 0, "31 December"), ("b", 1, "1 February")], "k string, t int, d string")
    out = series.infer_year(df, "k", "t", "d").orderBy("k", "t").collect()
    assert [r.d for r in out] == [datetime.date(2020, 12, 31), datetime.date(2021, 1, 1),
                                  datetime.date(2020, 12, 31), datetime.date(2020, 2, 1)]


def test_running_max_and_decreases(spark):
    df = _series(spark, [1, 3, 0, 3, 5])
    assert _values(series.running_max(df, "k", "t", "x")) == [1, 3, 3, 3, 5]
    assert series.count_decreases(df, "k", "t", "x").collect()[0].decreases == 1


@pytest.mark.parametrize("values,expected", [
    ([10, 20, -5, 30, 40], [10, 20, 25, 30, 40]),
    ([-1, 4, 8], [6, 4, 8]),
    ([3, -9, -3, 3], [3, 1, -1, 3]),
    ([-1], [None]),
])
def test_repair_negatives_uses_original_neighbours(spark, values, expected):
    assert _values(series.repair_negatives(_series(spark, values), "k", "t", "x")) == expected


def test_running_total_then_lead(spark):
    df = series.running_total(_series(spark, [10, 20, 25]), "k", "t", "x")
    out = series.lead_target(df, "k", "t", "x").orderBy("t").collect()
    assert [(r.x, r.target) for r in out] == [(10, 30), (30, 55)]


def test_sample_rows_exact_and_layout_independent(spark, sf01):
    from panelkit.operators.relational import sample_rows
    raw = spark.read.parquet(f"{sf01}/daily_metrics.parquet").select("seq", "district")
    a = sample_rows(raw, ["seq", "district"], 100, 42).collect()
    b = sample_rows(raw.repartition(7), ["seq", "district"], 100, 42).collect()
    assert len(a) == 100 and len(set(a)) == 100
    assert sorted(a) == sorted(b)
    distinct = raw.distinct().count()
    everything = sample_rows(raw, ["seq", "district"], distinct + 50, 1).count()
    assert everything == distinct


def test_stage_is_reused_until_refreshed(spark, sf001):
    first = panel.clean_daily_metrics_job(spark, sf001)
    again = panel.clean_daily_metrics_job(spark, sf001)
    assert first.inputFiles() == again.inputFiles()
    assert again.count() == panel.clean_daily_metrics_job(spark, sf001, refresh=True).count()


def test_whole_series_cleaning_plan_uses_one_exchange(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/daily_metrics.parquet")
    df = panel.clean_daily_metrics(raw, lines_per_chunk=None)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert F is not None


def test_ranged_cleaning_plan_shuffles_by_district_and_range(spark, sf01):
    import re
    raw = spark.read.parquet(f"{sf01}/daily_metrics.parquet")
    plan = panel.clean_daily_metrics(raw)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    keys = [tuple(re.sub(r"#\d+L?", "", k).strip() for k in s.split(",")[:-1]) for s in shuffles]
    # Lines, and the ordering columns for the range summary, by (district, range);
    # the one-row-per-range summary by district; nothing else is shuffled.
    assert sorted(keys) == [("district",), ("district", "_chunk"), ("district", "_chunk")]
    assert "BroadcastExchange" in plan


def _brute_knn(rows, cols, targets, k):
    """Plain-Python statement of the neighbour rule, pair by pair."""
    p = len(cols)
    out = {}
    for rid, blk, *vals in rows:
        filled = list(vals)
        for t in targets:
            j = cols.index(t)
            if vals[j] is not None:
                continue
            cands = []
            for did, dblk, *dv in rows:
                if dblk != blk or did == rid or dv[j] is None:
                    continue
                shared = [(a, b) for a, b in zip(vals, dv) if a is not None and b is not None]
                if not shared:
                    continue
                ssd = sum((a - b) ** 2 for a, b in shared)
                cands.append(((p / len(shared) * ssd) ** 0.5, did, dv[j]))
            cands.sort()
            if cands:
                picked = [v for _, _, v in cands[:k]]
                filled[j] = sum(picked) / len(picked)
        out[rid] = tuple(filled)
    return out


def test_tiled_and_banded_knn_match_brute_force(spark):
    # Made-up rows: ties at equal distance, donors sharing no measure, a block
    # whose only rows are receivers, and rows missing every target.
    rows = [
        (1, "a", 1.0, 2.0, None), (2, "a", 1.0, 2.0, 5.0), (3, "a", 1.0, 2.0, 7.0),
        (4, "a", None, None, 9.0), (5, "a", 3.0, None, 1.0), (6, "a", 1.0, 2.0, 3.0),
        (7, "a", None, 2.5, None), (8, "a", 0.0, 0.0, 0.0), (9, "a", None, None, None),
        (10, "b", None, 1.0, 2.0), (11, "b", None, 4.0, 8.0),
        (12, "c", 5.0, 5.0, 5.0), (13, "c", 5.0, 5.0, 6.0), (14, "c", 5.0, None, 4.0),
        (15, "c", 5.0, 5.0, None), (16, "c", 2.0, 2.0, 2.0), (17, "c", 5.0, 5.0, 5.0),
    ]
    cols = ["x", "y", "z"]
    df = spark.createDataFrame(rows, "id long, blk string, x double, y double, z double")
    want = _brute_knn(rows, cols, ["x", "z"], 2)
    runs = [("tiled", impute.tiled_knn_impute(df, "id", "blk", cols, ["x", "z"], k=2,
                                              receivers_per_tile=r, donors_per_tile=d))
            for r, d in [(4096, 32768), (1, 1), (2, 3)]]
    # Banded search: sort on y (which has gaps) or the default, chunks of 1 to many.
    runs += [("banded", impute.banded_knn_impute(df, "id", "blk", cols, ["x", "z"], k=2,
                                                 sort_col=sort, donors_per_chunk=d,
                                                 receivers_per_tile=r))
             for sort, d, r in [(None, 4096, 4096), ("y", 1, 1), ("y", 2, 3), ("x", 3, 2)]]
    for label, got in runs:
        res = {r["id"]: (r["x"], r["y"], r["z"]) for r in got.collect()}
        assert len(res) == len(rows)
        for rid, vals in want.items():
            assert res[rid] == pytest.approx(vals, nan_ok=True), (label, rid)


def test_banded_knn_sends_donors_only_where_receivers_look(spark, monkeypatch):
    # Made-up rows on a line; every tenth lacks y.
    df = spark.range(2000).selectExpr("id", "'a' AS blk", "CAST(id AS DOUBLE) AS x", "IF(id % 10 = 0, NULL, id * 0.001D) AS y")
    sent, search = spark.sparkContext.accumulator(0), impute._tile_neighbours

    def counting(*args, **options):
        run = search(*args, **options)

        def counted(receivers, donors):
            sent.add(len(donors))
            return run(receivers, donors)
        return counted

    monkeypatch.setattr(impute, "_tile_neighbours", counting)
    filled = impute.banded_knn_impute(df, "id", "blk", ["x", "y"], ["y"], k=2, donors_per_chunk=100, receivers_per_tile=40)
    assert filled.where("y IS NULL").count() == 0
    # Each of the 1,800 donors is sent once for the bounds and once for the search.
    assert 0 < sent.value <= 2 * 1800


@pytest.mark.parametrize("lines_per_chunk", [1, 7, 64])
def test_ranged_scan_equals_whole_series_scan(spark, sf01, odd, lines_per_chunk):
    from panelkit.sources.tables import read_table
    for data in (sf01, odd):
        raw = read_table(spark, data, "daily_metrics")
        whole = panel.clean_daily_metrics(raw, lines_per_chunk=None)
        ranged = panel.clean_daily_metrics(raw, lines_per_chunk=lines_per_chunk)
        assert ranged.columns == whole.columns
        assert ranged.exceptAll(whole).count() == 0
        assert whole.exceptAll(ranged).count() == 0


def test_ranged_year_inference_carries_rollovers_across_ranges(spark):
    months = ["5 December", "30 December", "1 January", "9 March", "31 December",
              "1 January", "2 January"]
    rows = [("a", i, d) for i, d in enumerate(months)] + [("b", 3, "31 December"),
                                                          ("b", 40, "1 January")]
    df = spark.createDataFrame(rows, "k string, t long, d string")
    for size in (1, 2, 3, 100):
        got = [r["d"].year for r in
               series.infer_year(df, "k", "t", "d", lines_per_chunk=size).orderBy("k", "t").collect()]
        assert got == [2020, 2020, 2021, 2021, 2021, 2022, 2022, 2020, 2021], size


def test_a_line_without_any_metric_takes_the_state_mean(spark):
    """Made-up lines: the second has no metric at all, and the last state has no count to give."""
    values = {c: 4.0 for c in panel.METRICS}
    lines = [{"seq": 1, "state": "A", "district": "a", **values}, {"seq": 2, "state": "A", "district": "a"},
             {"seq": 3, "state": "A", "district": "a", **values, "daily_tests": 8.0}, {"seq": 4, "state": "B", "district": "b"}]
    schema = "seq long, state string, district string, " + ", ".join(f"{c} double" for c in panel.METRICS)
    rows = [tuple(line.get(c) for c in ["seq", "state", "district", *panel.METRICS]) for line in lines]
    got = {r.seq: r.daily_tests for r in panel.panel_knn_impute(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: 4.0, 2: 6.0, 3: 8.0, 4: None}
