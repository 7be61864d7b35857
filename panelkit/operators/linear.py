"""Lasso regression from aggregated sufficient statistics.

A Lasso with intercept depends on the data only through the feature and label
means and covariances. One Spark aggregate returns those sums (per fold, if
asked), and coordinate descent then solves the p x p problem on the Spark
driver. A whole regularisation path over k folds costs one pass over the rows.

Objective: sum of squared errors / (2n) + alpha * sum |w|, intercept free.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.quantiles import complement_quantiles
from panelkit.operators.stages import (LinearModel, MedianImputer, MedianImputerModel,
                                       ScalerModel, composed_prediction)
from panelkit.operators.stats import GramStats, gram_by_group, qcol


def soft_threshold(x: float, a: float) -> float:
    return np.sign(x) * max(abs(x) - a, 0.0)


def duality_gap(C: np.ndarray, c: np.ndarray, var_y: float, w: np.ndarray,
                alpha: float) -> float:
    """Primal minus dual objective of the Lasso in covariance form (never negative)."""
    cw = float(c @ w)
    wcw = float(w @ C @ w)
    resid = max(var_y - 2.0 * cw + wcw, 0.0)
    primal = 0.5 * resid + alpha * float(np.sum(np.abs(w)))
    peak = float(np.max(np.abs(c - C @ w))) if len(w) else 0.0
    s = min(1.0, alpha / peak) if peak > 0 else 1.0
    dual = s * (var_y - cw) - 0.5 * s * s * resid
    return primal - dual


def _active_set_solution(C: np.ndarray, c: np.ndarray, alpha: float, w: np.ndarray
                         ) -> np.ndarray | None:
    """The exact minimiser for the support and signs of `w`, if they are optimal.

    On the support A with signs s the optimality conditions are linear:
    C_AA w_A = c_A - alpha s_A. The solution is returned when its signs agree
    with s and every coordinate off the support satisfies |c_j - C_jA w_A| <= alpha;
    otherwise None, and descent continues.
    """
    support = np.nonzero(w)[0]
    if len(support) == 0:
        return np.zeros_like(w) if np.max(np.abs(c), initial=0.0) <= alpha else None
    signs = np.sign(w[support])
    block = C[np.ix_(support, support)]
    try:
        solved = np.linalg.solve(block, c[support] - alpha * signs)
    except np.linalg.LinAlgError:
        return None
    if np.any(np.sign(solved) != signs):
        return None
    out = np.zeros_like(w)
    out[support] = solved
    resid = c - C @ out
    slack = alpha * (1.0 + 1e-9) + 1e-12 * max(1.0, float(np.max(np.abs(c))))
    off = np.ones(len(w), dtype=bool)
    off[support] = False
    if np.any(np.abs(resid[off]) > slack):
        return None
    return out


def lasso_active_set(C: np.ndarray, c: np.ndarray, alpha: float,
                     w0: np.ndarray | None = None) -> np.ndarray | None:
    """Exact minimiser of 1/2 w'Cw - c'w + alpha |w|_1 by a primal active-set method.

    The method of Osborne, Presnell and Turlach (2000): on the current support A
    with signs s, solve C_AA v = c_A - alpha s_A. If v keeps the signs, move there
    and add the coordinate that most violates |c_j - C_j w| <= alpha; otherwise
    step towards v only until the first coefficient reaches zero and drop it.
    Every step lowers the objective, so the support settles; warm-started from a
    nearby penalty it takes a few linear solves even when C is badly conditioned.
    Returns None if the result fails the optimality check.
    """
    p = len(c)
    usable = np.diag(C) > 0
    w = np.zeros(p) if w0 is None else np.where(usable, w0, 0.0)
    signs = np.sign(w)
    active = [j for j in range(p) if w[j] != 0]
    solved = not active
    for _ in range(50 * (p + 1)):
        if solved:
            grad = c - C @ w
            viol = np.where(usable & (w == 0), np.abs(grad), -np.inf)
            j = int(np.argmax(viol)) if p else 0
            if p == 0 or viol[j] <= alpha:
                break
            active.append(j)
            signs[j] = np.sign(grad[j])
        idx = np.array(active)
        try:
            v = np.linalg.solve(C[np.ix_(idx, idx)], c[idx] - alpha * signs[idx])
        except np.linalg.LinAlgError:
            return None
        wrong = np.sign(v) != signs[idx]
        if not np.any(wrong):
            w[:] = 0.0
            w[idx] = v
            solved = True
            continue
        d = v - w[idx]
        t, hit = 0.0, int(np.flatnonzero(wrong)[0])
        best = np.inf
        for k in np.flatnonzero(wrong):
            if d[k] != 0 and w[idx[k]] != 0:
                tk = -w[idx[k]] / d[k]
                if 0 <= tk < best:
                    best, hit = tk, k
        if np.isfinite(best):
            t = min(best, 1.0)
        w[idx] = w[idx] + t * d
        for j in [int(idx[hit])] + [int(j) for j in idx if w[j] == 0]:
            if j in active:
                active.remove(j)
            w[j] = 0.0
            signs[j] = 0.0
        solved = not active
    else:
        return None
    return _active_set_solution(C, c, alpha, w)


def lasso_cd(C: np.ndarray, c: np.ndarray, alpha: float, tol: float = 1e-10,
             max_iter: int = 100_000, w0: np.ndarray | None = None,
             var_y: float | None = None, polish: bool = True) -> np.ndarray:
    """Minimise 1/2 w'Cw - c'w + alpha |w|_1 by cyclic coordinate descent.

    C is the feature covariance and c the feature-label covariance; the minimiser
    is the Lasso solution with a free intercept. With the label variance `var_y`
    the descent stops once the duality gap is at most `tol * var_y`, a bound on
    the distance to the optimal objective; otherwise when no coordinate moves by
    more than `tol` relative to the largest coefficient.
    """
    p = len(c)
    w = np.zeros(p) if w0 is None else w0.copy()
    diag = np.diag(C).copy()
    cols = [C[:, j].copy() for j in range(p)]
    exact = _active_set_solution(C, c, alpha, w) if polish else None
    if exact is not None:
        return exact
    grad = c - C @ w  # c - Cw, kept current
    for sweep in range(max_iter):
        if sweep % 10 == 9:
            exact = _active_set_solution(C, c, alpha, w)
            if exact is not None:
                return exact
        biggest = 0.0
        for j in range(p):
            if diag[j] <= 0:
                if w[j] != 0:
                    grad += cols[j] * w[j]
                    w[j] = 0.0
                continue
            rho = grad[j] + diag[j] * w[j]
            new = soft_threshold(rho, alpha) / diag[j]
            delta = new - w[j]
            if delta != 0.0:
                grad -= cols[j] * delta
                w[j] = new
                biggest = max(biggest, abs(delta))
        if var_y is not None:
            if biggest == 0.0 or (sweep % 5 == 4
                                  and duality_gap(C, c, var_y, w, alpha) <= tol * var_y):
                break
        elif biggest <= tol * max(1.0, np.max(np.abs(w))):
            break
    return w


def lasso_path(C: np.ndarray, c: np.ndarray, alphas: Sequence[float],
               var_y: float | None = None) -> list[np.ndarray]:
    """Exact Lasso solutions of 1/2 w'Cw - c'w + alpha |w|_1 for every alpha.

    Follows the piecewise-linear solution path from the largest penalty down
    (the homotopy of Osborne, Presnell and Turlach 2000; LARS-Lasso of Efron et
    al. 2004): between breakpoints the active coefficients move along
    C_AA^-1 s_A, and a breakpoint is where a coefficient reaches zero or an
    inactive correlation reaches the penalty. Each result is checked against the
    optimality conditions and finished by coordinate descent if it falls short.
    """
    p = len(c)
    usable = np.diag(C) > 0
    order = sorted(range(len(alphas)), key=lambda i: -alphas[i])
    out: list[np.ndarray | None] = [None] * len(alphas)
    w = np.zeros(p)
    active: list[int] = []
    current = float(np.max(np.abs(np.where(usable, c, 0.0)), initial=0.0))
    for i in order:
        target = float(alphas[i])
        steps = 0
        while current > target and steps < 20 * (p + 1):
            steps += 1
            if not active:
                j = int(np.argmax(np.where(usable, np.abs(c), -1.0)))
                if not usable[j] or abs(c[j]) <= target:
                    current = target
                    break
                active = [j]
                current = abs(c[j])
                continue
            idx = np.array(active)
            resid = c - C @ w
            signs = np.sign(np.where(w[idx] != 0, w[idx], resid[idx]))
            d = np.linalg.lstsq(C[np.ix_(idx, idx)], signs, rcond=None)[0]
            a = C[:, idx] @ d
            gamma = current - target
            event, kind = None, None
            for k, j in enumerate(idx):
                if w[j] != 0 and d[k] != 0:
                    g = -w[j] / d[k]
                    if 1e-15 < g < gamma:
                        gamma, event, kind = g, j, "leave"
            for j in range(p):
                if j in active or not usable[j]:
                    continue
                for g in ((current - resid[j]) / (1.0 - a[j]) if a[j] != 1.0 else np.inf,
                          (current + resid[j]) / (1.0 + a[j]) if a[j] != -1.0 else np.inf):
                    if 1e-15 < g < gamma:
                        gamma, event, kind = g, j, "join"
            w[idx] = w[idx] + gamma * d
            current -= gamma
            if kind == "leave":
                w[event] = 0.0
                active.remove(event)
            elif kind == "join":
                active.append(event)
        current = min(current, target)
        exact = _active_set_solution(C, c, target, w)
        if exact is None:
            warm = out[order[order.index(i) - 1]] if order.index(i) > 0 else None
            exact = lasso_active_set(C, c, target, w)
            if exact is None and warm is not None:
                exact = lasso_active_set(C, c, target, warm)
        if exact is None:
            exact = lasso_cd(C, c, target, w0=w, var_y=var_y, polish=False)
        w = exact
        active = [j for j in range(p) if w[j] != 0]
        out[i] = w.copy()
    return out


def lasso_objective(stats: GramStats, w: np.ndarray, b: float, alpha: float) -> float:
    """SSE / 2n + alpha |w|_1 computed from the sums."""
    return mean_squared_error(stats, w, b) / 2.0 + alpha * float(np.sum(np.abs(w)))


def mean_squared_error(stats: GramStats, w: np.ndarray, b: float) -> float:
    """Mean of (y - b - w'x)^2 over the rows summarised by `stats`."""
    # Shift the model to the centred coordinates the sums were taken in.
    b0 = b + float(w @ stats.c) - stats.cy
    sse = (stats.syy - 2 * b0 * stats.sy - 2 * float(w @ stats.sxy) + stats.n * b0 * b0
           + 2 * b0 * float(w @ stats.sx) + float(w @ stats.sxx @ w))
    return max(sse, 0.0) / stats.n


def solve_standardized(stats: GramStats, alpha: float, tol: float = 1e-10,
                       scales: np.ndarray | None = None, centers: np.ndarray | None = None,
                       w0: np.ndarray | None = None):
    """Lasso on features standardised by `centers`/`scales` (default: from stats).

    Returns (weights on standardised features, intercept, centers, scales).
    """
    cov = stats.cov()
    if centers is None:
        centers = stats.mean()
    if scales is None:
        sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
        scales = np.where(sd > 0, sd, 1.0)
    C = cov / np.outer(scales, scales)
    c = stats.cov_y() / scales
    var_y = max(stats.syy / stats.n - (stats.sy / stats.n) ** 2, 0.0)
    w = lasso_path(C, c, [alpha], var_y=var_y)[0]
    mean_std = (stats.mean() - centers) / scales
    intercept = stats.ymean() - float(w @ mean_std)
    return w, intercept, centers, scales


def fit_fill_values(df: DataFrame, features: Sequence[str]) -> list[float | None]:
    """Training medians of each feature (the fill for nulls)."""
    return MedianImputer(list(features)).fit(df).getOrDefault("values")


def filled(features: Sequence[str], fills: Sequence[float | None]) -> list[Column]:
    return [F.coalesce(qcol(f).cast("double"), F.lit(v) if v is not None and v == v else
                       F.lit(None).cast("double")) for f, v in zip(features, fills)]


def lasso_pipeline(features: Sequence[str], fills, centers, scales, weights, intercept
                   ) -> PipelineModel:
    """Fitted median fill -> standard scaling -> linear model, as a PipelineModel."""
    return PipelineModel([
        MedianImputerModel(list(features), list(fills)),
        ScalerModel(list(features), [float(x) for x in centers], [float(x) for x in scales]),
        LinearModel(list(features), [float(x) for x in weights], float(intercept)),
    ])


def fit_scaled_lasso(df: DataFrame, features: Sequence[str], label: str, alpha: float = 1.0,
                     tol: float = 1e-10) -> PipelineModel:
    """Median fill, standard scaling and Lasso, all fitted on `df`.

    Three aggregates in total: medians, then (with the medians as pilot centres)
    the cross-product sums, from which means, population deviations and the
    standardised problem all follow.
    """
    features = list(features)
    fills = fit_fill_values(df, features)
    centres = [v if v is not None and v == v else 0.0 for v in fills]
    stats = gram_by_group(df, filled(features, fills), qcol(label), centres, 0.0)[None]
    w, b, centers, scales = solve_standardized(stats, alpha, tol)
    return lasso_pipeline(features, fills, centers, scales, w, b)


def pipeline_parts(model: PipelineModel):
    """(features, fills, centers, scales, weights, intercept) of a lasso pipeline."""
    imp, scaler, lin = model.stages[:3]
    return (imp.getInputCols(), imp.getOrDefault("values"), scaler.getOrDefault("centers"),
            scaler.getOrDefault("scales"), lin.getCoefficients(), lin.getIntercept())


def prediction_of(model: PipelineModel) -> Column:
    """The pipeline's prediction as one column expression over raw features."""
    return composed_prediction(model.stages)


def fold_complement_fits(df: DataFrame, features: Sequence[str], label: str, fold_col: str,
                         folds: Sequence[int], alpha: float = 1.0, tol: float = 1e-10
                         ) -> dict[int, PipelineModel]:
    """For each fold f, the scaled Lasso fitted on the rows of all other folds.

    Each row is summed once, under its own fold; the sums of a training set are the total less its
    fold's. The training sets fill gaps with different medians, so gaps are summed as indicators of
    their own, which turn into any fill afterwards.
    """
    features, p = list(features), len(features)
    medians = complement_quantiles(df, [qcol(f) for f in features], [0.5], F.col(fold_col))
    fills = {int(s): [m[0] if m else None for m in medians[int(s)]] for s in folds}
    pilot = [next((f[i] for f in fills.values() if f[i] is not None), 0.0) for i in range(p)]
    values = [qcol(f).cast("double") for f in features]
    gap = [v.isNull() | F.isnan(v) for v in values]
    gaps = df.agg(*[F.coalesce(F.max(g), F.lit(False)).alias(f"g{i}") for i, g in enumerate(gap)]).first()
    holed = [i for i in range(p) if gaps[i]]
    columns = [F.when(g, 0.0).otherwise(v - F.lit(c)) for v, g, c in zip(values, gap, pilot, strict=True)]
    columns += [gap[i].cast("double") for i in holed]
    per_fold = gram_by_group(df, columns, qcol(label), [0.0] * len(columns), 0.0, group=F.col(fold_col))
    total = reduce(GramStats.__add__, per_fold.values())
    models = {}
    for s, fill in fills.items():
        rest = total - per_fold[s] if s in per_fold else total
        turn = np.eye(p, len(columns))
        for k, i in enumerate(holed):
            turn[i, p + k] = (pilot[i] if fill[i] is None else fill[i]) - pilot[i]
        stats = GramStats(rest.n, turn @ rest.sx, rest.sy, turn @ rest.sxx @ turn.T, turn @ rest.sxy, rest.syy,
                          np.array(pilot, dtype=float), rest.cy)
        w, b, centers, scales = solve_standardized(stats, alpha, tol)
        models[s] = lasso_pipeline(features, fill, centers, scales, w, b)
    return models


def predict_by_fold(df: DataFrame, models: dict[int, PipelineModel], fold_col: str,
                    out: str = "prediction") -> DataFrame:
    """Score each row with the model of its fold, in one projection."""
    expr = None
    for f, m in models.items():
        p = prediction_of(m)
        expr = (F.when(F.col(fold_col) == f, p) if expr is None
                else expr.when(F.col(fold_col) == f, p))
    return df.withColumn(out, expr)
