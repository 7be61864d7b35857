"""Spark ML stages for preprocessing and linear models on named columns.

Each Estimator computes its statistics with one Spark aggregate; each fitted Model
is a set of plain column expressions, so scoring stays inside whole-stage code
generation and needs no vector UDTs or Python workers. Models save and load with
`PipelineModel.save` / `PipelineModel.load` through `DefaultParamsWritable`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.stats import qcol

# Rank accuracy of approximate quantiles: error at most n / accuracy ranks.
APPROX_ACCURACY = 10_000


def _clean(values: Sequence[float | None]) -> list[float]:
    return [float("nan") if v is None else float(v) for v in values]


def _lit(v: float) -> Column:
    return F.lit(None).cast("double") if v is None or math.isnan(v) else F.lit(float(v))


class _HasInputCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input column names",
                      typeConverter=TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class _Values(Params):
    values = Param(Params._dummy(), "values", "fitted value per column",
                   typeConverter=TypeConverters.toListFloat)


class _Scales(Params):
    centers = Param(Params._dummy(), "centers", "fitted centre per column",
                    typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted scale per column",
                   typeConverter=TypeConverters.toListFloat)


# ----------------------------------------------------------------------------
# Median fill
# ----------------------------------------------------------------------------

class MedianImputerModel(Model, _HasInputCols, _Values, DefaultParamsReadable,
                         DefaultParamsWritable):
    """Fills nulls with fitted medians (a column with no values stays null)."""

    def __init__(self, inputCols: list[str] | None = None, values: list[float] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols, values=_clean(values))

    def expressions(self) -> dict[str, Column]:
        vals = self.getOrDefault(self.values)
        return {c: F.coalesce(qcol(c).cast("double"), _lit(v))
                for c, v in zip(self.getInputCols(), vals)}

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


class MedianImputer(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Median of non-null values per column, interpolated between order statistics.

    Computed by distributed selection (`panelkit.operators.quantiles`), so no
    column's values are ever held in one buffer.
    """

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        from panelkit.operators.quantiles import column_quantiles
        cols = self.getInputCols()
        qs = column_quantiles(df, [qcol(c) for c in cols], [0.5])
        return MedianImputerModel(cols, [q[0] if q else None for q in qs])


# ----------------------------------------------------------------------------
# Scaling
# ----------------------------------------------------------------------------

class ScalerModel(Model, _HasInputCols, _Scales, DefaultParamsReadable, DefaultParamsWritable):
    """(x - centre) / scale per column; nulls stay null."""

    def __init__(self, inputCols: list[str] | None = None, centers=None, scales=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols, centers=_clean(centers), scales=_clean(scales))

    def expressions(self, source: dict[str, Column] | None = None) -> dict[str, Column]:
        source = source or {}
        out = {}
        for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.centers),
                           self.getOrDefault(self.scales)):
            x = source.get(c, qcol(c).cast("double"))
            out[c] = (x - _lit(m)) / F.lit(s)
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


def _unit(scale: float | None) -> float:
    return 1.0 if scale is None or scale == 0 or math.isnan(scale) else float(scale)


class StandardScaler(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Centre by the mean and scale by the population standard deviation (0 -> 1)."""

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, df: DataFrame) -> ScalerModel:
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            x = qcol(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = df.agg(*aggs).collect()[0]
        return ScalerModel(cols, [row[f"m{i}"] for i in range(len(cols))],
                           [_unit(row[f"s{i}"]) for i in range(len(cols))])


class RobustScaler(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Centre by the median and scale by the interquartile range (0 -> 1).

    Exact quantiles interpolate linearly between order statistics; with
    `approx=True` they come from a mergeable sketch with bounded rank error,
    the choice for very large inputs.
    """

    approx = Param(Params._dummy(), "approx", "use approximate quantiles",
                   typeConverter=TypeConverters.toBoolean)

    def __init__(self, inputCols: list[str] | None = None, approx: bool = False):
        super().__init__()
        self._setDefault(approx=False)
        if inputCols is not None:
            self._set(inputCols=inputCols, approx=approx)

    def _fit(self, df: DataFrame) -> ScalerModel:
        cols = self.getInputCols()
        probs = [0.25, 0.5, 0.75]
        if self.getOrDefault(self.approx):
            aggs = [F.percentile_approx(qcol(c).cast("double"), probs, APPROX_ACCURACY)
                    .alias(f"q{i}") for i, c in enumerate(cols)]
            row = df.agg(*aggs).collect()[0]
            found = [row[f"q{i}"] for i in range(len(cols))]
        else:
            from panelkit.operators.quantiles import column_quantiles
            found = column_quantiles(df, [qcol(c) for c in cols], probs)
        centers, scales = [], []
        for i in range(len(cols)):
            q = found[i]
            if not q or q[1] is None:
                centers.append(None)
                scales.append(1.0)
            else:
                centers.append(q[1])
                scales.append(_unit(q[2] - q[0]))
        return ScalerModel(cols, centers, scales)


# ----------------------------------------------------------------------------
# Categorical columns
# ----------------------------------------------------------------------------

class ModeImputerModel(Model, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls in string columns with fitted modes."""

    modes = Param(Params._dummy(), "modes", "fitted mode per column",
                  typeConverter=TypeConverters.toListString)

    def __init__(self, inputCols: list[str] | None = None, modes: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols, modes=[m if m is not None else "" for m in modes])
            self._has = [m is not None for m in modes]

    def expressions(self) -> dict[str, Column]:
        return {c: F.coalesce(qcol(c), F.lit(m) if m != "" else F.lit(None).cast("string"))
                for c, m in zip(self.getInputCols(), self.getOrDefault(self.modes))}

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column, ties to the smallest.

    Counted as a distributed group-by of (column, value), so high-cardinality
    columns never sit in one aggregation buffer; only one row per column returns.
    """
    cols = list(cols)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("k"), qcol(c).cast("string").alias("v"))
                                for c in cols])).alias("e")
    counts = (df.select(cells).select("e.k", "e.v").where(F.col("v").isNotNull())
                .groupBy("k", "v").count())
    best = counts.groupBy("k").agg(F.max("count").alias("top"))
    top = (counts.join(F.broadcast(best), "k")
                 .where(F.col("count") == F.col("top"))
                 .groupBy("k").agg(F.min("v").alias("mode")))
    found = {r["k"]: r["mode"] for r in top.collect()}
    return {c: found.get(c) for c in cols}


class ModeImputer(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        modes = column_modes(df, self.getInputCols())
        return ModeImputerModel(self.getInputCols(), [modes[c] for c in self.getInputCols()])


class OneHotModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column per fitted category; unseen or null values give all zeros."""

    inputCol = Param(Params._dummy(), "inputCol", "category column",
                     typeConverter=TypeConverters.toString)
    categories = Param(Params._dummy(), "categories", "fitted categories, ascending",
                       typeConverter=TypeConverters.toListString)
    prefix = Param(Params._dummy(), "prefix", "output name prefix",
                   typeConverter=TypeConverters.toString)

    def __init__(self, inputCol: str | None = None, categories: list[str] | None = None,
                 prefix: str | None = None):
        super().__init__()
        if inputCol is not None:
            self._set(inputCol=inputCol, categories=list(categories),
                      prefix=prefix if prefix is not None else f"{inputCol}_")

    def output_names(self) -> list[str]:
        p = self.getOrDefault(self.prefix)
        return [p + c for c in self.getOrDefault(self.categories)]

    def expressions(self) -> dict[str, Column]:
        x = qcol(self.getOrDefault(self.inputCol))
        return {name: F.when(x == F.lit(cat), 1.0).otherwise(0.0)
                for name, cat in zip(self.output_names(), self.getOrDefault(self.categories))}

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


class OneHotEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Categories are the distinct non-null values of the fitted rows, ascending."""

    inputCol = Param(Params._dummy(), "inputCol", "category column",
                     typeConverter=TypeConverters.toString)

    def __init__(self, inputCol: str | None = None):
        super().__init__()
        if inputCol is not None:
            self._set(inputCol=inputCol)

    def _fit(self, df: DataFrame) -> OneHotModel:
        col = self.getOrDefault(self.inputCol)
        cats = [r[0] for r in df.select(qcol(col)).where(qcol(col).isNotNull())
                .distinct().orderBy(col).collect()]
        return OneHotModel(col, cats)


# ----------------------------------------------------------------------------
# Linear model
# ----------------------------------------------------------------------------

class LinearModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """prediction = intercept + sum of coefficient * feature (null features count 0)."""

    featureCols = Param(Params._dummy(), "featureCols", "feature columns",
                        typeConverter=TypeConverters.toListString)
    coefficients = Param(Params._dummy(), "coefficients", "coefficients",
                         typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept",
                      typeConverter=TypeConverters.toFloat)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column",
                          typeConverter=TypeConverters.toString)

    def __init__(self, featureCols: list[str] | None = None, coefficients=None,
                 intercept: float = 0.0, predictionCol: str = "prediction"):
        super().__init__()
        self._setDefault(predictionCol="prediction", intercept=0.0)
        if featureCols is not None:
            self._set(featureCols=list(featureCols), coefficients=[float(c) for c in coefficients],
                      intercept=float(intercept), predictionCol=predictionCol)

    def getCoefficients(self) -> list[float]:
        return self.getOrDefault(self.coefficients)

    def getIntercept(self) -> float:
        return self.getOrDefault(self.intercept)

    def expression(self, source: dict[str, Column] | None = None) -> Column:
        source = source or {}
        out = F.lit(self.getIntercept())
        for c, w in zip(self.getOrDefault(self.featureCols), self.getCoefficients()):
            if w != 0.0:
                x = source.get(c, qcol(c).cast("double"))
                out = out + F.lit(w) * F.coalesce(x, F.lit(0.0))
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.predictionCol), self.expression())


class ColumnSelector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the listed columns (a pipeline's final projection)."""

    keep = Param(Params._dummy(), "keep", "columns to keep",
                 typeConverter=TypeConverters.toListString)

    def __init__(self, keep: list[str] | None = None):
        super().__init__()
        if keep is not None:
            self._set(keep=list(keep))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[qcol(c) for c in self.getOrDefault(self.keep)])


def composed_prediction(stages: Sequence[Model]) -> Column:
    """One prediction expression for [fill..., scaler..., LinearModel] stages."""
    source: dict[str, Column] = {}
    for st in stages:
        if isinstance(st, MedianImputerModel):
            source.update(st.expressions())
        elif isinstance(st, ScalerModel):
            source.update(st.expressions(source))
        elif isinstance(st, LinearModel):
            return st.expression(source)
    raise ValueError("stages end without a LinearModel")
