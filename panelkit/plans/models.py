"""Model jobs over the training table: Lasso fits, validation folds, scoring and reports.

The Lasso is fitted from aggregated sufficient statistics (see
`panelkit.operators.linear`): a fit, a whole penalty path, or one model per fold
costs one or two passes over the rows. Fitted models are Spark ML pipelines of
column expressions, saved under the session's work root and reused by every job
that scores with them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelkit.operators import evaluate, splits
from panelkit.operators.linear import (fit_scaled_lasso, fold_complement_fits, lasso_path,
                                       mean_squared_error, pipeline_parts, predict_by_fold,
                                       prediction_of)
from panelkit.operators.stages import (MedianImputer, ScalerModel, StandardScaler,
                                       composed_prediction)
from panelkit.operators.stats import GramStats, gram_by_group, qcol
from panelkit.plans.dimensions import merged_panel_job, repaired_panel, training_table_job
from panelkit.plans.features import (KEYS, LABEL, feature_columns, fitted_preprocessing,
                                     preprocessed_columns)
from panelkit.sources.stages import cached_stage, path_exists, stage_path
from panelkit.sources.tables import table_path

GROUP = "district"
FOLDS = 5
SEED = 42
LASSO_ALPHA = 1.0
CV_ALPHAS = np.logspace(-4, 1, 50)
INTERCEPT = "(intercept)"

COEFFICIENT_SCHEMA = StructType([StructField("feature", StringType()),
                                 StructField("coefficient", DoubleType())])


def _source_key(data_dir: str) -> str:
    return table_path(data_dir, "daily_metrics")


# ----------------------------------------------------------------------------
# Fold assignments and holdouts
# ----------------------------------------------------------------------------

def kfold_assign_job(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    tt = training_table_job(spark, data_dir)
    return splits.kfold_assign(tt.select(*KEYS), GROUP, ["dates"], k)


def group_folds(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """The training table with each district's fold, written once as a stage."""
    path = stage_path(spark, f"group_folds_{k}", _source_key(data_dir))
    return cached_stage(spark, path, lambda: splits.group_kfold_assign(
        spark, training_table_job(spark, data_dir), GROUP, k))


def group_kfold_assign_job(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    return group_folds(spark, data_dir, k).select(*KEYS, "fold")


def random_holdout_job(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                       seed: int = SEED) -> DataFrame:
    tt = training_table_job(spark, data_dir).select(*KEYS)
    return splits.random_holdout(tt, KEYS, test_size, seed)


def group_holdout_job(spark: SparkSession, data_dir: str, train_size: float = 0.8,
                      seed: int = SEED) -> DataFrame:
    tt = training_table_job(spark, data_dir).select(*KEYS)
    return splits.group_holdout(tt, GROUP, train_size, seed)


# ----------------------------------------------------------------------------
# Lasso fits
# ----------------------------------------------------------------------------

def coefficients_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per feature plus '(intercept)' with its coefficient."""
    feats, _, _, _, weights, intercept = pipeline_parts(model)
    rows = [(f, float(w)) for f, w in zip(feats, weights)] + [(INTERCEPT, float(intercept))]
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def fitted_lasso(spark: SparkSession, data_dir: str, alpha: float = LASSO_ALPHA,
                 refresh: bool = False) -> PipelineModel:
    """The scaled Lasso on all training rows, saved once under the work root."""
    path = stage_path(spark, f"lasso_model_{alpha!r}", _source_key(data_dir))
    if refresh or not path_exists(spark, f"{path}/metadata"):
        tt = training_table_job(spark, data_dir)
        fit_scaled_lasso(tt, feature_columns(tt), LABEL, alpha).write().overwrite().save(path)
    return PipelineModel.load(path)


def lasso_fit_job(spark: SparkSession, data_dir: str, alpha: float = LASSO_ALPHA) -> DataFrame:
    return coefficients_table(spark, fitted_lasso(spark, data_dir, alpha))


def lasso_path_scores(df: DataFrame, features: Sequence[str], label: str, fold_col: str,
                      alphas: Sequence[float]) -> tuple[list[float], list[float]]:
    """Mean test MSE over folds for each penalty, from one aggregate of per-fold sums.

    Fill values and scaling are fitted once on all rows; each fold's training
    statistics are the totals minus that fold's own, and the penalty path is
    solved from large to small penalties with warm starts.
    """
    features = list(features)
    fill = MedianImputer(features).fit(df)
    scaler = StandardScaler(features).fit(fill.transform(df))
    xs = scaler.expressions(fill.expressions())
    cols = [xs[f] for f in features]
    per_fold = gram_by_group(df, cols, qcol(label), [0.0] * len(features), 0.0,
                             group=F.col(fold_col))
    folds = sorted(f for f in per_fold if f is not None)
    total = per_fold[folds[0]]
    for f in folds[1:]:
        total = GramStats(total.n + per_fold[f].n, total.sx + per_fold[f].sx,
                          total.sy + per_fold[f].sy, total.sxx + per_fold[f].sxx,
                          total.sxy + per_fold[f].sxy, total.syy + per_fold[f].syy,
                          total.c, total.cy)
    order = sorted(range(len(alphas)), key=lambda i: -alphas[i])
    mse = [0.0] * len(alphas)
    for f in folds:
        train, test = total - per_fold[f], per_fold[f]
        C, c = train.cov(), train.cov_y()
        var_y = max(train.syy / train.n - (train.sy / train.n) ** 2, 0.0)
        path = lasso_path(C, c, [float(a) for a in alphas], var_y=var_y)
        for i in order:
            w = path[i]
            b = train.ymean() - float(w @ train.mean())
            mse[i] += mean_squared_error(test, w, b) / len(folds)
    return [float(a) for a in alphas], mse


def lasso_cv(df: DataFrame, features: Sequence[str], label: str, fold_col: str,
             alphas: Sequence[float] = CV_ALPHAS) -> list[tuple[float, float, bool]]:
    """(alpha, mean_mse, chosen); the lowest score wins, ties to the larger alpha."""
    alphas, mse = lasso_path_scores(df, features, label, fold_col, alphas)
    best = min(range(len(alphas)), key=lambda i: (mse[i], -alphas[i]))
    return [(a, m, i == best) for i, (a, m) in enumerate(zip(alphas, mse))]


def lasso_cv_job(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Penalty scores by contiguous k-fold CV; the chosen penalty is refitted on all rows."""
    tt = training_table_job(spark, data_dir)
    folds = splits.kfold_assign(tt, GROUP, ["dates"], k)
    rows = lasso_cv(folds, feature_columns(tt), LABEL, "fold")
    chosen = next(a for a, _, c in rows if c)
    fitted_lasso(spark, data_dir, chosen)
    return spark.createDataFrame(rows, "alpha double, mean_mse double, chosen boolean")


# ----------------------------------------------------------------------------
# Out-of-fold predictions and scoring
# ----------------------------------------------------------------------------

def oof_predictions(df: DataFrame, features: Sequence[str], label: str, fold_col: str = "fold",
                    alpha: float = LASSO_ALPHA, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each row predicted by the Lasso fitted on the other folds."""
    folds = [r[0] for r in df.select(fold_col).distinct().collect() if r[0] is not None]
    models = fold_complement_fits(df, features, label, fold_col, sorted(folds), alpha)
    scored = predict_by_fold(df, models, fold_col)
    return scored.select(*keys, F.col(fold_col).cast("int").alias("fold"),
                         qcol(label).cast("double").alias("ground_truth"), "prediction")


def oof_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold Lasso predictions over district folds, written once as a stage."""
    path = stage_path(spark, "oof_lasso", _source_key(data_dir))

    def build():
        folded = group_folds(spark, data_dir)
        return oof_predictions(folded, feature_columns(folded.drop("fold")), LABEL)
    return cached_stage(spark, path, build)


def cross_val_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold test RMSE, MAE and R^2, and fold 0 with their unweighted mean."""
    per = evaluate.regression_metrics(oof_predict_job(spark, data_dir)).where(F.col("fold") > 0)
    per = per.select("fold", "rmse", "mae", "r2")
    mean = per.agg(F.lit(0).alias("fold"), F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"),
                   F.avg("r2").alias("r2"))
    return per.unionByName(mean)


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.regression_metrics(oof_predict_job(spark, data_dir))


def score(df: DataFrame, model: PipelineModel, keys: Sequence[str] = KEYS) -> DataFrame:
    """Row key and the model's prediction, as one projection over the raw columns."""
    return df.select(*keys, composed_prediction(model.stages).alias("prediction"))


def batch_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(training_table_job(spark, data_dir), fitted_lasso(spark, data_dir))


def next_day_forecast(merged: DataFrame, model: PipelineModel, group: str = GROUP) -> DataFrame:
    """The model's forecast from the last row of each district, which training has to leave out.

    Returns district, state, dates and the rebuilt cumulative count of that row, and the forecast of
    the count one row later.
    """
    rows = repaired_panel(merged)
    later = F.lead(F.lit(True)).over(Window.partitionBy(group).orderBy("dates"))
    last = rows.withColumn("_later", later).where(F.col("_later").isNull())
    return last.select(group, "state", "dates", F.col("cum_positive_cases").cast("double").alias("cum_positive_cases"),
                       composed_prediction(model.stages).alias("forecast"))


def next_day_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of all districts by the Lasso fitted on the training table."""
    return next_day_forecast(merged_panel_job(spark, data_dir), fitted_lasso(spark, data_dir))


def model_save_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, write the model, read it back and score with the reloaded copy."""
    tt = training_table_job(spark, data_dir)
    model = fit_scaled_lasso(tt, feature_columns(tt), LABEL, LASSO_ALPHA)
    path = stage_path(spark, "lasso_saved", _source_key(data_dir))
    model.write().overwrite().save(path)
    return score(tt, PipelineModel.load(path))


def overfit_report_job(spark: SparkSession, data_dir: str, test_fold: int = 1) -> DataFrame:
    """Lasso fitted on all folds but one; train and test metrics side by side."""
    folded = group_folds(spark, data_dir)
    feats = feature_columns(folded.drop("fold"))
    is_test = F.col("fold") == test_fold
    model = fit_scaled_lasso(folded.where(~is_test), feats, LABEL, LASSO_ALPHA)
    scored = folded.select(F.when(is_test, "test").otherwise("train").alias("split"),
                           qcol(LABEL).cast("double").alias("actual"),
                           prediction_of(model).alias("prediction"))
    return evaluate.split_report(scored, "split", "actual", "prediction")


# ----------------------------------------------------------------------------
# Residual reports over the out-of-fold predictions
# ----------------------------------------------------------------------------

def residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.residuals(oof_predict_job(spark, data_dir), KEYS)


def residual_histogram_job(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return evaluate.histogram(spark, residuals_job(spark, data_dir), "residual", bins)


def hexbin_density_job(spark: SparkSession, data_dir: str, gridsize: int = 50) -> DataFrame:
    return evaluate.hexbin_density(oof_predict_job(spark, data_dir), "ground_truth",
                                   "prediction", gridsize)


def ols_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.ols_calibration(spark, oof_predict_job(spark, data_dir))


def residual_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.residual_diagnostics(oof_predict_job(spark, data_dir), "district", "dates")


# ----------------------------------------------------------------------------
# Explanations of the linear model
# ----------------------------------------------------------------------------

def coefficient_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Features by absolute coefficient: rank 1 is the largest, ties by name."""
    feats, _, _, _, weights, _ = pipeline_parts(model)
    order = sorted(range(len(feats)), key=lambda i: (-abs(weights[i]), feats[i]))
    rows = [(feats[i], float(weights[i]), float(abs(weights[i])), r)
            for r, i in enumerate(order, start=1)]
    return spark.createDataFrame(
        rows, "feature string, coefficient double, abs_coefficient double, rank int")


def coefficient_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coefficient_importance(spark, fitted_lasso(spark, data_dir))


def linear_shap(df: DataFrame, model: PipelineModel, preprocessing: PipelineModel,
                background: DataFrame | None = None, keys: Sequence[str] = KEYS) -> DataFrame:
    """SHAP values of a linear pipeline: coefficient * (value - background mean).

    Values are those of `preprocessing`, and the model's coefficients are converted to their
    units. Preprocessed features that the model doesn't use, such as indicators, have SHAP
    values of 0. The background means are one aggregate. Each row's values are computed once, as an
    array, and its cells look up their feature's name, weight and mean by their place in it.
    """
    feats, _, _, scales, weights, _ = pipeline_parts(model)
    per_unit = {f: w / s for f, w, s in zip(feats, weights, scales, strict=True)}
    units = {f: s for stage in preprocessing.stages if isinstance(stage, ScalerModel)
             for f, s in zip(stage.getInputCols(), stage.getOrDefault("scales"), strict=True)}
    values = {f: c.cast("double") for f, c in preprocessed_columns(preprocessing).items()}
    bg = background if background is not None else df
    means = bg.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(values.values())]).collect()[0]

    def constants(of) -> Column:
        return F.array(*[F.lit(of(i, f)) for i, f in enumerate(values)])[F.col("_at")]
    weight = constants(lambda _, f: float(per_unit[f] * units[f]) if f in per_unit and f in units else None)
    shap = F.when(weight.isNull(), 0.0).otherwise(weight * (F.col("_value") - constants(lambda i, _: means[i] or 0.0)))
    cells = df.select(*keys, F.posexplode(F.array(*values.values())).alias("_at", "_value"))
    return cells.select(*keys, constants(lambda _, f: f).alias("feature"), F.col("_value").alias("value"),
                        shap.alias("shap"))


def linear_shap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tt = training_table_job(spark, data_dir)
    return linear_shap(tt, fitted_lasso(spark, data_dir), fitted_preprocessing(spark, data_dir))


def shap_importance(shap: DataFrame, top: int = 15) -> DataFrame:
    """The `top` features by mean |shap|; rank 1 is the highest, ties by name."""
    means = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    order = [F.col("mean_abs_shap").desc_nulls_last(), F.col("feature")]
    best = means.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "feature", "mean_abs_shap")


def shap_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shap_importance(linear_shap_job(spark, data_dir))


def shap_normalize(shap: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """shap / (largest |shap| of its feature + 1e-10); the maxima are one small aggregate."""
    peaks = shap.groupBy("feature").agg(F.max(F.abs("shap")).alias("_peak"))
    return (shap.join(F.broadcast(peaks), "feature")
                .select(*keys, "feature",
                        (F.col("shap") / (F.col("_peak") + F.lit(1e-10))).alias("shap_norm")))


def shap_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shap_normalize(linear_shap_job(spark, data_dir))


IMPORTANCE_KEYWORDS = ("population", "literacy", "density", "gdp")


def filter_features(importance: DataFrame, keywords: Sequence[str] = IMPORTANCE_KEYWORDS,
                    col: str = "feature") -> DataFrame:
    """Rows whose name contains a keyword, both lower-cased without spaces or '%'."""
    name = F.translate(F.lower(F.col(col)), " %", "")
    hit = None
    for k in keywords:
        kw = k.lower().replace(" ", "").replace("%", "")
        cond = name.contains(kw)
        hit = cond if hit is None else hit | cond
    return importance.where(hit) if hit is not None else importance.limit(0)


def filter_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_features(shap_importance_job(spark, data_dir))


KERNEL_SHAP_ROWS = 100


def linear_predictor(model: PipelineModel):
    """NumPy prediction function of a fitted fill -> scale -> linear pipeline."""
    _, fills, centers, scales, weights, intercept = pipeline_parts(model)
    fills = np.array([0.0 if v is None or v != v else v for v in fills])
    centers, scales = np.array(centers), np.array(scales)
    weights = np.array(weights)

    def predict(x: np.ndarray) -> np.ndarray:
        filled = np.where(np.isnan(x), fills, x)
        return intercept + ((filled - centers) / scales) @ weights
    return predict


def kernel_shap_job(spark: SparkSession, data_dir: str, n_rows: int = KERNEL_SHAP_ROWS
                    ) -> DataFrame:
    """Kernel SHAP of the Lasso on a seeded sample of rows, which is also the background."""
    from panelkit.operators.explain import kernel_shap
    from panelkit.operators.relational import sample_rows
    tt = training_table_job(spark, data_dir)
    feats = feature_columns(tt)
    picked = tt.join(sample_rows(tt.select(*KEYS), KEYS, n_rows, SEED), KEYS, "left_semi")
    sample = picked.select(*KEYS, *[qcol(f).cast("double").alias(f"_x{i}")
                                    for i, f in enumerate(feats)])
    cols = [f"_x{i}" for i in range(len(feats))]
    background = np.array([[np.nan if v is None else v for v in r]
                           for r in sample.select(*cols).collect()], dtype=float)
    shap = kernel_shap(sample, background, cols, KEYS,
                       linear_predictor(fitted_lasso(spark, data_dir)))
    names = F.element_at(F.array(*[F.lit(f) for f in feats]),
                         F.regexp_extract("feature", r"_x(\d+)", 1).cast("int") + 1)
    return shap.select(*KEYS, names.alias("feature"), "value", "shap")
