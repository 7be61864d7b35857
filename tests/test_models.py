"""Checks of statistics, splits, solvers and evaluation against brute-force answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators import splits
from panelkit.operators.linear import fit_scaled_lasso, lasso_cd, pipeline_parts
from panelkit.operators.stats import pairwise_correlations
from panelkit.plans import features, models


def _frame(spark, X, y=None):
    rows = [tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v)
                  for v in row) + ((float(y[i]),) if y is not None else ())
            for i, row in enumerate(X)]
    names = [f"c{i}" for i in range(len(X[0]))] + (["y"] if y is not None else [])
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))


def test_pairwise_correlations_match_numpy_on_complete_pairs(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 4))
    X[:, 1] += X[:, 0]
    X[rng.random(200) < 0.2, 2] = np.nan
    X[:, 3] = 5.0  # a constant column has no correlation
    stats = pairwise_correlations(_frame(spark, X), ["c0", "c1", "c2", "c3"])
    for (i, j), (r, n) in stats.items():
        both = ~np.isnan(X[:, i]) & ~np.isnan(X[:, j])
        assert n == both.sum()
        if j == 3 or i == 3:
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(X[both, i], X[both, j])[0, 1], abs=1e-9)


def test_lasso_meets_optimality_conditions(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(300, 5)) * [1, 10, 0.1, 3, 1]
    y = X @ [2.0, 0.3, 0.0, -1.0, 0.0] + 4 + rng.normal(size=300)
    X[rng.random(300) < 0.1, 0] = np.nan
    df = _frame(spark, X, y)
    feats = [f"c{i}" for i in range(5)]
    alpha = 0.3
    model = fit_scaled_lasso(df, feats, "y", alpha)
    _, fills, centers, scales, w, b = pipeline_parts(model)
    Z = np.where(np.isnan(X), np.array(fills), X)
    Z = (Z - np.array(centers)) / np.array(scales)
    r = y - Z @ np.array(w) - b
    grad = Z.T @ r / len(y)
    assert abs(r.mean()) < 1e-8
    for j in range(5):
        if w[j] != 0:
            assert grad[j] == pytest.approx(alpha * np.sign(w[j]), abs=1e-6)
        else:
            assert abs(grad[j]) <= alpha + 1e-6


def test_coordinate_descent_closed_form_single_feature():
    # y = 2x with x of population variance 1: w = 2 - alpha.
    w = lasso_cd(np.array([[1.0]]), np.array([2.0]), 0.5, var_y=4.0)
    assert w[0] == pytest.approx(1.5, abs=1e-9)


def test_kfold_sizes_follow_row_order(spark):
    df = spark.createDataFrame([("a", i) for i in range(4)] + [("b", i) for i in range(3)],
                               "g string, t int")
    out = splits.kfold_assign(df, "g", ["t"], 3).orderBy("g", "t").collect()
    assert [r.fold for r in out] == [1, 1, 1, 2, 2, 3, 3]


def test_group_kfold_balances_greedily(spark):
    sizes = {"w": 7, "x": 5, "y": 4, "z": 1}
    df = spark.createDataFrame([(g, i) for g, n in sizes.items() for i in range(n)],
                               "g string, t int")
    out = splits.group_kfold_assign(spark, df, "g", 2)
    folds = {r.g: r.fold for r in out.select("g", "fold").distinct().collect()}
    assert folds["w"] == folds["z"] and folds["x"] == folds["y"] != folds["w"]
    assert out.groupBy("g").agg(F.count_distinct("fold").alias("k")).where("k > 1").count() == 0


def test_random_holdout_takes_ceiling_share_independent_of_layout(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("k"))
    a = splits.random_holdout(df, ["k"], 0.2, 7)
    b = splits.random_holdout(df.repartition(5), ["k"], 0.2, 7)
    assert a.where("split = 'test'").count() == 201
    assert (sorted(r.k for r in a.where("split = 'test'").collect())
            == sorted(r.k for r in b.where("split = 'test'").collect()))


def test_homotopy_path_matches_long_coordinate_descent():
    from panelkit.operators.linear import lasso_path
    rng = np.random.default_rng(5)
    base = rng.normal(size=(400, 3))
    X = np.hstack([base, base @ rng.normal(size=(3, 4)) + 0.01 * rng.normal(size=(400, 4))])
    y = X @ rng.normal(size=7) + rng.normal(size=400)
    Xc, yc = X - X.mean(0), y - y.mean()
    C, c = Xc.T @ Xc / 400, Xc.T @ yc / 400
    alphas = list(np.logspace(-4, 1, 30))
    path = lasso_path(C, c, alphas, var_y=float(yc @ yc / 400))

    def objective(w, a):
        return 0.5 * w @ C @ w - c @ w + a * np.abs(w).sum()

    for a, w in zip(alphas, path):
        slow = lasso_cd(C, c, a, tol=1e-14, var_y=float(yc @ yc / 400), polish=False)
        assert objective(w, a) <= objective(slow, a) + 1e-9 * max(1.0, abs(objective(slow, a)))


def test_path_reaches_optimality_on_exactly_collinear_features():
    from panelkit.operators.linear import duality_gap, lasso_active_set, lasso_path
    rng = np.random.default_rng(11)
    base = rng.normal(size=(300, 4))
    # An exact copy, an exact sum and a nearly collinear column, as derived
    # per-capita and cumulative measures produce.
    X = np.hstack([base, base[:, :1], base[:, 1:2] + base[:, 2:3],
                   base[:, 3:4] + 1e-6 * rng.normal(size=(300, 1))])
    y = X @ np.array([3.0, -2.0, 1.0, 4.0, 0.5, 0.0, -4.0]) + rng.normal(size=300)
    Xc, yc = X - X.mean(0), y - y.mean()
    C, c = Xc.T @ Xc / 300, Xc.T @ yc / 300
    var_y = float(yc @ yc / 300)
    alphas = list(np.logspace(-4, 1, 25))
    for a, w in zip(alphas, lasso_path(C, c, alphas, var_y=var_y)):
        assert duality_gap(C, c, var_y, w, a) <= 1e-9 * var_y
        assert np.all(np.abs(c - C @ w)[w == 0] <= a * (1 + 1e-9) + 1e-12)
    cold = lasso_active_set(C, c, 1e-3)
    assert cold is not None and duality_gap(C, c, var_y, cold, 1e-3) <= 1e-9 * var_y


def test_kernel_shap_of_a_linear_model_is_its_closed_form():
    from panelkit.operators.explain import coalitions, kernel_shap_row
    rng = np.random.default_rng(6)
    background = rng.normal(size=(30, 6))
    w = rng.normal(size=6)

    def predict(x):
        return 1.5 + x @ w

    x = rng.normal(size=6)
    phi, fx = kernel_shap_row(x, background, coalitions(6, 200, 1), predict)
    assert np.allclose(phi, w * (x - background.mean(axis=0)), atol=1e-9)
    assert phi.sum() == pytest.approx(fx - predict(background).mean())


def test_exact_quantiles_match_numpy_with_ties_nulls_and_groups(spark):
    from panelkit.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=500) * 1e6, np.full(200, 3.0), [1e-300, -1e300],
                           rng.integers(0, 5, 300).astype(float)])
    groups = rng.integers(0, 3, len(vals))
    rows = [(int(gr), float(v)) for gr, v in zip(groups, vals)] + [(0, None), (1, float("nan"))]
    df = spark.createDataFrame(rows, "g long, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.333]
    got = exact_quantiles(df, [F.col("v")], probs, F.col("g"))
    for gr in range(3):
        want = np.quantile(vals[groups == gr], probs)
        assert np.allclose(got[(gr, 0)], want, rtol=1e-12, atol=0)
    one = exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "v double"),
                          [F.col("v")], [0.25, 0.5, 0.75])
    assert one[(None, 0)] == [1.75, 3.0, 5.25]


def test_prepared_rows_and_kept_features(spark, sf001):
    rows = features.prepare_features_job(spark, sf001)
    assert rows.columns == ["state", "district", "dates", "target"]
    stored = features.stage_path(spark, "prepared_features", sf001)
    kept = [r.feature for r in spark.read.parquet(f"{stored}/kept_features").orderBy("position").collect()]
    assert spark.read.parquet(f"{stored}/rows").columns == [*rows.columns, *kept]
    assert rows.count() == features.training_table_job(spark, sf001).count()


def test_group_folds_follow_the_greedy_order(spark):
    import heapq
    import random

    from panelkit.operators import splits
    rng = random.Random(3)
    rows = [(f"d{g:03d}",) for g in rng.sample(range(700), 450) for _ in range(rng.choice([1, 2, 2, 7, 40]))]
    counts = {}
    for (name,) in rows:
        counts[name] = counts.get(name, 0) + 1
    heap, expected = [(0, f) for f in range(1, 6)], {None: None}
    for name in sorted(counts, key=lambda n: (-counts[n], n)):
        load, fold = heapq.heappop(heap)
        expected[name] = fold
        heapq.heappush(heap, (load + counts[name], fold))
    df = spark.createDataFrame([*rows, (None,)], "g string")
    out = splits.group_kfold_assign(spark, df, "g").collect()
    assert len(out) == len(rows) + 1
    assert {r["g"]: r["fold"] for r in out} == expected


def test_row_positions_count_over_groups(spark):
    from panelkit.operators import splits
    rows = [(f"é{g * 37 % 500}", t) for g in range(500) for t in range(g % 3 + 1)]
    out = splits.row_positions(spark.createDataFrame(rows, "g string, t int"), "g", ["t"]).collect()
    assert [(r["g"], r["t"]) for r in sorted(out, key=lambda r: r["_pos"])] == sorted(rows)
    assert sorted(r["_pos"] for r in out) == list(range(len(rows)))


def test_linear_shap_adds_up_to_the_prediction(spark, sf001):
    """Values are the preprocessed ones; SHAP values sum to prediction minus mean prediction."""
    shap = models.linear_shap_job(spark, sf001)
    per_row = {(r.district, r.dates): r.s for r in shap.groupBy("district", "dates").agg(F.sum("shap").alias("s")).collect()}
    scored = {(r.district, r.dates): r.prediction for r in models.batch_score_job(spark, sf001).collect()}
    mean = sum(scored.values()) / len(scored)
    assert all(abs(per_row[k] - (p - mean)) < 1e-6 * max(1, abs(mean)) for k, p in scored.items())
    names = [r.feature_name for r in features.feature_lineage_job(spark, sf001).orderBy("position").collect()]
    wide = {(r.district, r.dates): dict(zip(names, r.features)) for r in features.preprocess_features_job(spark, sf001).collect()}
    rows = shap.where("feature like 'daily%' or feature like 'state%'").collect()
    assert rows and all(abs(r.value - wide[r.district, r.dates][r.feature]) < 1e-9 for r in rows)


def test_linear_shap_computes_each_value_once(spark, sf001):
    """A row's cells come from an array of its values; cells built as structs take more than twice the time."""
    plan = models.linear_shap_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(" in plan and "struct(" not in plan


def test_forecast_takes_the_row_that_training_leaves_out(spark, sf001):
    from panelkit.plans.dimensions import merged_panel_job, training_table_job
    got = {r.district: r for r in models.next_day_forecast_job(spark, sf001).collect()}
    last = {r.district: r.d for r in merged_panel_job(spark, sf001).groupBy("district").agg(F.max("dates").alias("d")).collect()}
    assert {k: r.dates for k, r in got.items()} == last
    # The label of the last training row is the count that the forecast starts from.
    labels = training_table_job(spark, sf001).groupBy("district").agg(F.max_by("target", "dates").alias("y")).collect()
    assert labels and all(abs(got[r.district].cum_positive_cases - r.y) < 1e-6 for r in labels)


def test_fold_fits_equal_separate_fits(spark):
    """Made-up rows with gaps, ties, a column with gaps in one fold only, and one without values."""
    from panelkit.operators.linear import fold_complement_fits
    from panelkit.operators.quantiles import complement_quantiles
    draw = np.random.default_rng(3)
    rows = []
    for k in range(400):
        a, b, c = draw.normal(), float(draw.integers(0, 3)), 10**6 * draw.random()
        rows.append((k % 4 + 1, a if k % 7 else None, b, c if k % 4 or k % 3 else None, None, 3 * a - b + c / 10**6 + draw.normal() / 9))
    df = spark.createDataFrame(rows, "fold int, a double, b double, c double, d double, y double")
    names = ["a", "b", "c", "d"]
    found = complement_quantiles(df, [F.col(n) for n in names], [0.25, 0.5, 1.0], F.col("fold"))
    fits = fold_complement_fits(df, names, "y", "fold", [1, 2, 3, 4], 0.01)
    for fold in (1, 2, 3, 4):
        rest = df.where(F.col("fold") != fold)
        for i, name in enumerate(names):
            held = [r[0] for r in rest.select(name).collect() if r[0] is not None]
            assert found[fold][i] == (pytest.approx(list(np.quantile(held, [0.25, 0.5, 1.0]))) if held else None)
        for got, want in zip(pipeline_parts(fits[fold])[4:], pipeline_parts(fit_scaled_lasso(rest, names, "y", 0.01))[4:]):
            assert got == pytest.approx(want, rel=1e-8, abs=1e-10)


def test_group_folds_of_stored_rows(spark, tmp_path):
    from panelkit.operators import splits
    rows = [(f"d{k % 381:03d}", k) for k in range(2000)]
    spark.createDataFrame(rows, "district string, day long").write.parquet(str(tmp_path / "rows"))
    folds = splits.group_kfold_assign(spark, spark.read.parquet(str(tmp_path / "rows")), "district", 5)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and sum(sizes) == 2000 and max(sizes) - min(sizes) <= 6


def test_quantiles_of_many_magnitudes_take_few_passes(spark):
    from panelkit.operators.quantiles import complement_quantiles
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        seen.add(1)
        return value

    values = [10.0**k for k in range(-60, 61)]
    df = spark.createDataFrame([(k % 2, v) for k, v in enumerate(values)], "fold int, v double")
    found = complement_quantiles(df, [counted("v")], [0.5], F.col("fold"))
    assert found == {0: [[np.median(values[1::2])]], 1: [[np.median(values[::2])]]}
    assert seen.value <= 15 * len(values)
