"""Feature jobs over the training table: screening, scaling, encoding and selection.

The features of the training table are its numeric columns other than the label.
Screening statistics (correlations, F scores, variances) are one Spark aggregate
each; only a few dozen numbers per feature reach the Spark driver. Row-level
outputs are plain column expressions over the table, so they scale with it and
never leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

from panelkit.functions.columns import numeric_columns
from panelkit.functions.scalar import ratio, row_sum
from panelkit.operators.stages import (MedianImputer, ModeImputer, OneHotEncoder, OneHotModel,
                                       RobustScaler, ScalerModel, StandardScaler)
from panelkit.operators.stats import f_score, pairwise_correlations, qcol
from panelkit.plans.dimensions import training_table_job
from panelkit.sources.stages import path_exists, stage_path
from panelkit.sources.tables import table_path

LABEL = "target"
KEYS = ["district", "dates"]
CATEGORICAL = ["state"]
TARGET_CORR_THRESHOLD = 0.85
FEATURE_CORR_THRESHOLD = 0.8
LEAK_EXEMPT = ("cum_tests",)
VARIANCE_THRESHOLD = 0.01
ONE_HOT_FIT_BEFORE = "2021-01-01"


def feature_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """The numeric columns other than the label, in column order."""
    return numeric_columns(df, exclude=[label])


def _long(df: DataFrame, keys: Sequence[str], exprs: dict[str, Column], name: str,
          value: str) -> DataFrame:
    """One row per input row and entry of `exprs`: keys, entry name, value."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(k).alias(name), v.cast("double").alias(value))
        for k, v in exprs.items()])).alias("_e")
    return df.select(*keys, cells).select(*keys, f"_e.{name}", f"_e.{value}")


# ----------------------------------------------------------------------------
# Design matrix
# ----------------------------------------------------------------------------

def design_matrix(df: DataFrame, label: str = LABEL, keys: Sequence[str] = KEYS
                  ) -> DataFrame:
    """Row key, features as an array in column order (nulls kept) and the label."""
    feats = feature_columns(df, label)
    return df.select(*keys, F.array(*[qcol(c).cast("double") for c in feats]).alias("features"),
                     qcol(label).cast("double").alias("label"))


def design_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return design_matrix(training_table_job(spark, data_dir))


# ----------------------------------------------------------------------------
# Fitted column transforms, reported in long form
# ----------------------------------------------------------------------------

def median_impute(df: DataFrame, cols: Sequence[str] | None = None,
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """Each feature value, or the fitted median where null, one row per cell."""
    cols = list(cols or feature_columns(df))
    model = MedianImputer(cols).fit(df)
    return _long(df, keys, model.expressions(), "feature", "value")


def robust_scale(df: DataFrame, cols: Sequence[str] | None = None,
                 keys: Sequence[str] = KEYS, approx: bool = False) -> DataFrame:
    """(x - median) / IQR per feature cell; an IQR of 0 counts as 1."""
    cols = list(cols or feature_columns(df))
    model = RobustScaler(cols, approx=approx).fit(df)
    return _long(df, keys, model.expressions(), "feature", "scaled")


def standard_scale(df: DataFrame, cols: Sequence[str] | None = None,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """(x - mean) / population std per feature cell; a std of 0 counts as 1."""
    cols = list(cols or feature_columns(df))
    model = StandardScaler(cols).fit(df)
    return _long(df, keys, model.expressions(), "feature", "scaled")


def one_hot_encode(df: DataFrame, col: str = "state", fit_rows: Column | None = None,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per input row and fitted category with its 0/1 indicator."""
    fitted = df.where(fit_rows) if fit_rows is not None else df
    model = OneHotEncoder(col).fit(fitted)
    cats = model.getOrDefault(model.categories)
    x = qcol(col)
    if not cats:
        return df.select(*keys, F.lit(None).cast("string").alias("category"),
                         F.lit(None).cast("double").alias("indicator")).limit(0)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"),
                 F.when(x == F.lit(c), 1.0).otherwise(0.0).alias("indicator"))
        for c in cats])).alias("_e")
    return df.select(*keys, cells).select(*keys, "_e.category", "_e.indicator")


def median_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_impute(training_table_job(spark, data_dir))


def robust_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return robust_scale(training_table_job(spark, data_dir))


def robust_scale_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return robust_scale(training_table_job(spark, data_dir), approx=True)


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_scale(training_table_job(spark, data_dir))


def one_hot_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """State indicators fitted on the rows dated before 2021."""
    return one_hot_encode(training_table_job(spark, data_dir), "state",
                          F.col("dates") < F.to_date(F.lit(ONE_HOT_FIT_BEFORE)))


# ----------------------------------------------------------------------------
# Preprocessing pipeline and its lineage
# ----------------------------------------------------------------------------

def fit_preprocessing(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = (),
                      numeric_keep: Sequence[str] | None = None) -> PipelineModel:
    """Median fill and robust scaling of numerics; mode fill and one-hot of categoricals.

    `numeric_keep` restricts the scaled numerics that reach the feature vector
    (the survivors of a variance or F-score screen); fills are fitted on all.
    """
    stages = [MedianImputer(list(numeric)), RobustScaler(list(numeric))]
    if categorical:
        stages.append(ModeImputer(list(categorical)))
        stages += [OneHotEncoder(c) for c in categorical]
    model = Pipeline(stages=stages).fit(df)
    if numeric_keep is not None:
        model._numeric_keep = list(numeric_keep)
    return model


def vector_slots(model: PipelineModel) -> list[tuple[str, str]]:
    """(source column, feature name) of each slot of the preprocessed vector."""
    numeric = getattr(model, "_numeric_keep", None)
    slots = []
    for st in model.stages:
        if isinstance(st, ScalerModel):
            cols = st.getInputCols()
            slots += [(c, c) for c in cols if numeric is None or c in numeric]
        elif isinstance(st, OneHotModel):
            src = st.getOrDefault(st.inputCol)
            slots += [(src, name) for name in st.output_names()]
    return slots


def preprocessed_columns(model: PipelineModel) -> dict[str, Column]:
    """Column expression of every vector slot over the raw input columns."""
    source: dict[str, Column] = {}
    out: dict[str, Column] = {}
    for st in model.stages:
        if isinstance(st, ScalerModel):
            for c, e in st.expressions(source).items():
                out[c] = e
        elif isinstance(st, OneHotModel):
            cat = st.getOrDefault(st.inputCol)
            x = source.get(cat, qcol(cat))
            for name, value in zip(st.output_names(), st.getOrDefault(st.categories)):
                out[name] = F.when(x == F.lit(value), 1.0).otherwise(0.0)
        elif hasattr(st, "expressions"):
            source.update(st.expressions())
    return {name: out[name] for _, name in vector_slots(model)}


def preprocess(df: DataFrame, model: PipelineModel, keys: Sequence[str] = KEYS) -> DataFrame:
    """Row key and the preprocessed feature vector as array<double>."""
    cols = preprocessed_columns(model)
    return df.select(*keys, F.array(*[c.cast("double") for c in cols.values()]).alias("features"))


def fitted_preprocessing(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The preprocessing fitted on all training rows, saved once under the work root."""
    path = stage_path(spark, "preprocessing", table_path(data_dir, "daily_metrics"))
    if not path_exists(spark, f"{path}/metadata"):
        tt = training_table_job(spark, data_dir)
        fit_preprocessing(tt, feature_columns(tt), CATEGORICAL).write().overwrite().save(path)
    return PipelineModel.load(path)


def preprocess_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess(training_table_job(spark, data_dir), fitted_preprocessing(spark, data_dir))


LINEAGE_SCHEMA = StructType([StructField("position", IntegerType()),
                             StructField("source_column", StringType()),
                             StructField("feature_name", StringType())])


def feature_lineage(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per vector slot: position, source column and final feature name."""
    rows = [(i, src, name) for i, (src, name) in enumerate(vector_slots(model))]
    return spark.createDataFrame(rows, LINEAGE_SCHEMA)


def feature_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tt = training_table_job(spark, data_dir)
    return feature_lineage(spark, fit_preprocessing(tt, feature_columns(tt), CATEGORICAL))


# ----------------------------------------------------------------------------
# Screens: label correlation, collinearity, F score, variance
# ----------------------------------------------------------------------------

def _label_correlations(df: DataFrame, feats: list[str], label: str) -> dict[str, tuple]:
    cols = [*feats, label]
    li = len(feats)
    stats = pairwise_correlations(df, cols, [(i, li) for i in range(li)])
    return {feats[i]: stats[(i, li)] for i in range(li)}


def target_correlation_screen(df: DataFrame, label: str = LABEL,
                              threshold: float = TARGET_CORR_THRESHOLD,
                              exempt: Sequence[str] = LEAK_EXEMPT,
                              feats: Sequence[str] | None = None) -> list[tuple[str, float, bool]]:
    """(feature, r with label, kept): dropped when |r| > threshold and not exempt."""
    feats = list(feats or feature_columns(df, label))
    corr = _label_correlations(df, feats, label)
    out = []
    for f in feats:
        r = corr[f][0]
        kept = not (r is not None and abs(r) > threshold and f not in set(exempt))
        out.append((f, r, kept))
    return out


def collinearity_screen(df: DataFrame, feats: Sequence[str],
                        threshold: float = FEATURE_CORR_THRESHOLD) -> list[tuple[str, int, bool]]:
    """(feature, position, kept): dropped when |r| with any earlier feature > threshold."""
    feats = list(feats)
    stats = pairwise_correlations(df, feats)
    dropped = set()
    for (i, j), (r, _) in stats.items():
        if r is not None and abs(r) > threshold:
            dropped.add(max(i, j))
    return [(f, i, i not in dropped) for i, f in enumerate(feats)]


def f_score_screen(df: DataFrame, label: str = LABEL, k: int | None = 10,
                   feats: Sequence[str] | None = None) -> list[tuple[str, float, int, bool]]:
    """(feature, F, rank, kept) with F = r^2 / (1 - r^2) * (n - 2); null F ranks last."""
    feats = list(feats or feature_columns(df, label))
    corr = _label_correlations(df, feats, label)
    scores = [(f, f_score(*corr[f])) for f in feats]
    order = sorted(range(len(feats)),
                   key=lambda i: (scores[i][1] is None,
                                  -(scores[i][1] if scores[i][1] is not None else 0.0), i))
    keep = len(feats) if k is None else min(k, len(feats))
    out = [None] * len(feats)
    for rank, i in enumerate(order, start=1):
        out[i] = (feats[i], scores[i][1], rank, rank <= keep)
    return out


def variance_screen(df: DataFrame, feats: Sequence[str] | None = None,
                    threshold: float = VARIANCE_THRESHOLD) -> list[tuple[str, float, bool]]:
    """(feature, population variance after robust scaling, kept = variance > threshold)."""
    feats = list(feats or feature_columns(df))
    scaled = RobustScaler(feats).fit(df).expressions()
    row = df.agg(*[F.var_pop(scaled[f]).alias(f"v{i}") for i, f in enumerate(feats)]) \
            .collect()[0]
    out = []
    for i, f in enumerate(feats):
        v = row[f"v{i}"]
        v = None if v is None or math.isnan(v) else v
        out.append((f, v, v is not None and v > threshold))
    return out


def _table(spark: SparkSession, rows, fields) -> DataFrame:
    return spark.createDataFrame(rows, StructType([StructField(n, t) for n, t in fields]))


def drop_target_correlated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tt = training_table_job(spark, data_dir)
    return _table(spark, target_correlation_screen(tt),
                  [("feature", StringType()), ("r", DoubleType()), ("kept", BooleanType())])


def drop_collinear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tt = training_table_job(spark, data_dir)
    return _table(spark, collinearity_screen(tt, feature_columns(tt)),
                  [("feature", StringType()), ("position", IntegerType()),
                   ("kept", BooleanType())])


def select_k_best_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    tt = training_table_job(spark, data_dir)
    return _table(spark, f_score_screen(tt, k=k),
                  [("feature", StringType()), ("f_score", DoubleType()),
                   ("rank", IntegerType()), ("kept", BooleanType())])


def variance_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tt = training_table_job(spark, data_dir)
    return _table(spark, variance_screen(tt),
                  [("feature", StringType()), ("variance", DoubleType()),
                   ("kept", BooleanType())])


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelkit.operators.stats import correlation_matrix
    tt = training_table_job(spark, data_dir)
    return correlation_matrix(spark, tt, numeric_columns(tt))


def label_summary_job(spark: SparkSession, data_dir: str, label: str = LABEL) -> DataFrame:
    from panelkit.operators.stats import label_summary
    return label_summary(training_table_job(spark, data_dir), label)


def _label_summary_sql() -> str:
    from panelkit.plans.dimensions import TRAINING_TABLE_SQL
    return ("WITH tt AS (" + TRAINING_TABLE_SQL + ")\n"
            "SELECT count(target) AS n,\n"
            "       CAST(100.0 * count(*) FILTER (WHERE target = 0) AS DOUBLE) / count(target)"
            " AS pct_zero,\n"
            "       avg(target) AS mean, stddev_samp(target) AS stddev\nFROM tt\n")


# Label summary over the training table: non-null count, percent of zeros,
# mean and sample standard deviation.
LABEL_SUMMARY_SQL = _label_summary_sql()


def _training_numeric() -> list[str]:
    """Numeric columns of the training table, in column order (label last)."""
    from panelkit.plans import dimensions as dims
    from panelkit.plans.panel import METRICS
    merged = [*METRICS, *dims.PROFILE_COLUMNS, "density", "primary_health_centers",
              *dims.FACILITY_NUMERIC, *dims.LAB_TYPES]
    return [c for c in merged if c not in dims.LEAKY_COLUMNS] + [LABEL]


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _correlation_matrix_sql() -> str:
    from panelkit.plans.dimensions import TRAINING_TABLE_SQL
    cols = _training_numeric()
    pairs = ",\n    ".join(
        "{'col_a': '" + a.replace("'", "''") + "', 'col_b': '" + b.replace("'", "''")
        + f"', 'r': corr({_q(a)}, {_q(b)}), 'n': count(*) FILTER (WHERE {_q(a)} IS NOT NULL"
        f" AND {_q(b)} IS NOT NULL)}}"
        for a in cols for b in cols if a != b)
    return ("WITH tt AS (" + TRAINING_TABLE_SQL + "),\nall_pairs AS (SELECT [\n    " + pairs
            + "\n] AS l FROM tt)\n"
            "SELECT u.col_a AS col_a, u.col_b AS col_b,\n"
            "       CASE WHEN u.n < 2 OR isnan(u.r) THEN NULL ELSE u.r END AS r, u.n AS n\n"
            "FROM (SELECT unnest(l) AS u FROM all_pairs)\n")


# Pearson r of every ordered pair of numeric training columns over the rows
# where both are present, with the count of those rows.
CORRELATION_MATRIX_SQL = _correlation_matrix_sql()


# Leak guard over the same correlations: a feature is dropped exactly when
# |r| with the label exceeds 0.85 and it is not exempt (cum_tests); null r stays.
DROP_TARGET_CORRELATED_SQL = ("WITH pairs AS (" + CORRELATION_MATRIX_SQL + ")\n"
                              "SELECT col_a AS feature, r,\n"
                              "       coalesce(NOT (abs(r) > 0.85 AND col_a <> 'cum_tests'), true)"
                              " AS kept\n"
                              f"FROM pairs WHERE col_b = '{LABEL}'\n")


def _drop_collinear_sql() -> str:
    feats = [c for c in _training_numeric() if c != LABEL]
    positions = ", ".join("('" + f.replace("'", "''") + f"', {i})" for i, f in enumerate(feats))
    return ("WITH pairs AS (" + CORRELATION_MATRIX_SQL + "),\n"
            f"pos AS (SELECT * FROM (VALUES {positions}) t(feature, position))\n"
            "SELECT p.feature, CAST(p.position AS INTEGER) AS position,\n"
            "       NOT EXISTS (SELECT 1 FROM pairs c JOIN pos q ON q.feature = c.col_b\n"
            "                   WHERE c.col_a = p.feature AND q.position < p.position\n"
            "                     AND abs(c.r) > 0.8) AS kept\n"
            "FROM pos p\n")


# Collinearity screen: a feature is dropped when |r| with any earlier feature in
# column order exceeds 0.8, whether or not that earlier feature is kept.
DROP_COLLINEAR_SQL = _drop_collinear_sql()


def _select_k_best_sql(k: int = 10) -> str:
    feats = [c for c in _training_numeric() if c != LABEL]
    positions = ", ".join("('" + f.replace("'", "''") + f"', {i})" for i, f in enumerate(feats))
    return ("WITH pairs AS (" + CORRELATION_MATRIX_SQL + "),\n"
            f"pos AS (SELECT * FROM (VALUES {positions}) t(feature, position)),\n"
            "scored AS (SELECT p.feature, p.position,\n"
            "                  CASE WHEN c.r IS NULL OR c.n < 3 THEN NULL\n"
            "                       WHEN abs(c.r) >= 1 THEN CAST('inf' AS DOUBLE)\n"
            "                       ELSE c.r * c.r / (1 - c.r * c.r) * (c.n - 2) END AS f_score\n"
            f"           FROM pos p JOIN pairs c ON c.col_a = p.feature AND c.col_b = '{LABEL}'),\n"
            "ranked AS (SELECT feature, f_score, CAST(row_number() OVER (\n"
            "               ORDER BY f_score IS NULL, f_score DESC, position) AS INTEGER) AS rank\n"
            "           FROM scored)\n"
            f"SELECT feature, f_score, rank, rank <= {min(k, len(feats))} AS kept FROM ranked\n")


# Univariate screen: F = r^2 / (1 - r^2) * (n - 2) against the label, ranked
# (null last, ties by column position); the best 10 are kept.
SELECT_K_BEST_SQL = _select_k_best_sql()


def _fitted_long_sql() -> str:
    """Training features in long form (nulls kept) with their all-row statistics."""
    from panelkit.plans.dimensions import TRAINING_TABLE_SQL
    feats = [c for c in _training_numeric() if c != LABEL]
    wide = ", ".join(f"CAST({_q(c)} AS DOUBLE) AS {_q(c)}" for c in feats)
    return ("WITH tt AS (" + TRAINING_TABLE_SQL + "),\n"
            f"wide AS (SELECT district, dates, {wide} FROM tt),\n"
            "long AS (SELECT district, dates, feature, x FROM wide UNPIVOT INCLUDE NULLS\n"
            f"         (x FOR feature IN ({', '.join(_q(c) for c in feats)}))),\n"
            "fit AS (SELECT feature, quantile_cont(x, 0.5) AS med,\n"
            "               quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,\n"
            "               avg(x) AS mean, stddev_pop(x) AS sd\n"
            "        FROM long GROUP BY feature),\n"
            "robust AS (SELECT district, dates, feature,\n"
            "                  (x - med) / CASE WHEN iqr = 0 THEN 1 ELSE iqr END AS scaled\n"
            "           FROM long JOIN fit USING (feature))\n")


# Robust scaling fitted on all rows: (x - median) / IQR, an IQR of 0 counts as 1.
ROBUST_SCALE_SQL = _fitted_long_sql() + "SELECT district, dates, feature, scaled FROM robust\n"

# Standard scaling fitted on all rows: (x - mean) / population sd, sd 0 counts as 1.
STANDARD_SCALE_SQL = _fitted_long_sql() + (
    "SELECT district, dates, feature,\n"
    "       (x - mean) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS scaled\n"
    "FROM long JOIN fit USING (feature)\n")

# Median fill fitted on all rows.
MEDIAN_IMPUTE_SQL = _fitted_long_sql() + (
    "SELECT district, dates, feature, coalesce(x, med) AS value FROM long JOIN fit USING (feature)\n")

# Population variance after robust scaling; kept when above 0.01.
VARIANCE_FILTER_SQL = _fitted_long_sql() + (
    "SELECT feature, var_pop(scaled) AS variance,\n"
    "       coalesce(var_pop(scaled) > 0.01, false) AS kept\n"
    "FROM robust GROUP BY feature\n")


# ----------------------------------------------------------------------------
# Engineered features and the full screen
# ----------------------------------------------------------------------------

def engineer_features(df: DataFrame) -> DataFrame:
    """Add ratio and interaction features whose inputs are present.

    tests_per_capita = daily_tests / (population + 1e-5);
    cases_per_capita = daily_positive_cases / (population + 1e-5);
    total_beds = sum of the bed counts present (null as 0);
    beds_per_1000 = total_beds / (population / 1000 + 1e-5);
    test_efficiency = daily_positive_cases / (daily_tests + 1e-5);
    elderly_density = density * 'Female to Male ratio'. A zero divisor gives null.
    """
    have = set(df.columns)
    new: dict[str, Column] = {}
    if {"daily_tests", "population"} <= have:
        new["tests_per_capita"] = ratio("daily_tests", "population", eps=1e-5)
    if {"daily_positive_cases", "population"} <= have:
        new["cases_per_capita"] = ratio("daily_positive_cases", "population", eps=1e-5)
    beds = [c for c in ("rural_beds", "urban_beds", "public_beds") if c in have]
    if beds and "population" in have:
        total = row_sum(beds)
        new["total_beds"] = total
        new["beds_per_1000"] = F.try_divide(total, F.col("population") / F.lit(1000.0)
                                            + F.lit(1e-5))
    if {"daily_positive_cases", "daily_tests"} <= have:
        new["test_efficiency"] = ratio("daily_positive_cases", "daily_tests", eps=1e-5)
    if {"density", "Female to Male ratio"} <= have:
        new["elderly_density"] = qcol("density") * qcol("Female to Male ratio")
    return df.withColumns(new) if new else df


def select_features(df: DataFrame, label: str = LABEL, k: int | None = None,
                    target_threshold: float = TARGET_CORR_THRESHOLD,
                    feature_threshold: float = FEATURE_CORR_THRESHOLD,
                    exempt: Sequence[str] = LEAK_EXEMPT) -> list[str]:
    """Features kept by the leak guard, the collinearity screen and the top-k F score."""
    feats = feature_columns(df, label)
    kept = [f for f, _, keep in target_correlation_screen(df, label, target_threshold, exempt,
                                                          feats) if keep]
    kept = [f for f, _, keep in collinearity_screen(df, kept, feature_threshold) if keep]
    if k is not None and kept:
        kept = [f for f, _, _, keep in f_score_screen(df, label, k, kept) if keep]
    return kept


def prepare_features(df: DataFrame, label: str = LABEL, k: int | None = None,
                     keep_other: Sequence[str] = ("state", "district", "dates")
                     ) -> tuple[DataFrame, list[str]]:
    """Engineered features added, screened; returns the rows and the kept features."""
    eng = engineer_features(df)
    kept = select_features(eng, label, k)
    cols = [c for c in keep_other if c in eng.columns] + [label] + kept
    return eng.select(*[qcol(c) for c in cols]), kept


def prepare_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and label of the prepared rows.

    The prepared table and the list of kept features are stored under the work root, in a folder
    that depends on the input.
    """
    rows, kept = prepare_features(training_table_job(spark, data_dir))
    folder = stage_path(spark, "prepared_features", data_dir)
    listing = spark.createDataFrame([(i, f) for i, f in enumerate(kept)],
                                    "position int, feature string")
    listing.coalesce(1).write.mode("overwrite").parquet(f"{folder}/kept_features")
    rows.write.mode("overwrite").parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows").select("state", "district", "dates", LABEL)
