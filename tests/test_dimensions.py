import math

import pytest

from panelkit.plans import dimensions, features, panel
from tests.oracle import assert_matches


CASES = [
    ("clean_labs", dimensions.labs_job, dimensions.CLEAN_LABS_SQL),
    ("clean_region_profile", dimensions.region_profile_job, dimensions.CLEAN_REGION_PROFILE_SQL),
    ("merged_panel", dimensions.merged_panel_job, dimensions.MERGED_PANEL_SQL),
    ("training_table", dimensions.training_table_job, dimensions.TRAINING_TABLE_SQL),
    ("label_summary", features.label_summary_job, features.LABEL_SUMMARY_SQL),
    ("correlation_matrix", features.correlation_matrix_job, features.CORRELATION_MATRIX_SQL),
    ("drop_target_correlated", features.drop_target_correlated_job,
     features.DROP_TARGET_CORRELATED_SQL),
    ("drop_collinear", features.drop_collinear_job, features.DROP_COLLINEAR_SQL),
    ("select_k_best", features.select_k_best_job, features.SELECT_K_BEST_SQL),
    ("robust_scale", features.robust_scale_job, features.ROBUST_SCALE_SQL),
    ("standard_scale", features.standard_scale_job, features.STANDARD_SCALE_SQL),
    ("median_impute", features.median_impute_job, features.MEDIAN_IMPUTE_SQL),
    ("variance_filter", features.variance_filter_job, features.VARIANCE_FILTER_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_dimension_jobs_match_oracle(spark, request, which, name, job, sql):
    data = request.getfixturevalue(which)
    assert_matches(job(spark, data), data, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_region_profile_is_one_complete_row_per_state(spark, request, which):
    data = request.getfixturevalue(which)
    rows = dimensions.region_profile_job(spark, data).collect()
    states = [r["state"] for r in rows]
    assert len(states) == len(set(states))
    assert all("&" not in s for s in states if s is not None)
    for r in rows:
        if r["population"] is not None and r["area"]:
            assert r["density"] == pytest.approx(r["population"] / r["area"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merged_panel_keeps_exactly_the_rows_of_states_in_every_dimension(spark, request, which):
    data = request.getfixturevalue(which)
    clean = panel.clean_daily_metrics_job(spark, data)
    dims = [dimensions.region_profile_job(spark, data),
            dimensions.clean_health_facilities_job(spark, data),
            dimensions.labs_job(spark, data)]
    known = set.intersection(*[{r["state"] for r in d.select("state").collect()} for d in dims])
    want = sum(1 for r in clean.select("state").collect() if r["state"] in known)
    assert dimensions.merged_panel_job(spark, data).count() == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_training_table_labels_each_day_with_the_next_cumulative_count(spark, request, which):
    data = request.getfixturevalue(which)
    tt = dimensions.training_table_job(spark, data).toPandas()
    merged = dimensions.merged_panel_job(spark, data).select("district").toPandas()
    per_district = merged.groupby("district").size()
    assert len(tt) == int((per_district - 1).clip(lower=0).sum())
    assert not set(dimensions.LEAKY_COLUMNS) & set(tt.columns)
    for _, g in tt.sort_values(["district", "dates"]).groupby("district"):
        nxt = g["cum_positive_cases"].to_numpy()[1:]
        got = g["target"].to_numpy()[:-1]
        for a, b in zip(got, nxt):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)


def test_every_lab_type_is_counted(spark):
    labs = spark.createDataFrame([("Goa", "Mobile Laboratory"), ("Goa", "Private Laboratory"), ("Goa", None)],
                                 "state string, type string")
    assert dimensions.clean_labs(labs).first().asDict() == {
        "state": "Goa", "Mobile Laboratory": 1, "Private Laboratory": 1}
