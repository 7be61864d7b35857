"""Model-agnostic Kernel SHAP (Lundberg and Lee 2017) for a bounded set of rows.

The rows to explain and the background are bounded samples. For every explained
row, coalitions of features are drawn with the Shapley kernel's size
distribution; each coalition's value is the model's mean output over the
background rows with the coalition's features set to the row's values. A
weighted least-squares fit with the efficiency constraint (the values sum to
the prediction minus the mean prediction) gives the SHAP values. Each row's work
is NumPy inside its own task; only the background and the coalition design are
shipped to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def coalitions(m: int, n_samples: int, seed: int) -> np.ndarray:
    """Coalition masks: all singletons and their complements, then kernel-sized draws."""
    rng = np.random.default_rng(seed)
    rows = [np.eye(m, dtype=bool)[i] for i in range(m)]
    rows += [~r for r in rows]
    sizes = np.arange(1, m)
    probs = (m - 1) / (sizes * (m - sizes))
    probs = probs / probs.sum()
    while len(rows) < max(n_samples, 2 * m):
        s = int(rng.choice(sizes, p=probs))
        mask = np.zeros(m, dtype=bool)
        mask[rng.choice(m, size=s, replace=False)] = True
        rows.append(mask)
    return np.array(rows)


def kernel_shap_row(x: np.ndarray, background: np.ndarray, masks: np.ndarray,
                    predict: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, float]:
    """SHAP values of one row and its prediction, under the efficiency constraint."""
    m = len(x)
    b = len(background)
    synth = np.where(masks[:, None, :], x[None, None, :], background[None, :, :])
    values = predict(synth.reshape(-1, m)).reshape(len(masks), b).mean(axis=1)
    base = float(np.mean(predict(background)))
    fx = float(predict(x[None, :])[0])
    z = masks.astype(float)
    # Eliminate the last feature with the constraint sum(phi) = fx - base.
    target = values - base - z[:, -1] * (fx - base)
    design = z[:, :-1] - z[:, -1:]
    sizes = z.sum(axis=1)
    weights = np.where((sizes > 0) & (sizes < m), 1.0, 1e6)
    sw = np.sqrt(weights)[:, None]
    head = np.linalg.lstsq(design * sw, target * sw[:, 0], rcond=None)[0]
    return np.append(head, (fx - base) - head.sum()), fx


def kernel_shap(rows: DataFrame, background: np.ndarray, features: Sequence[str],
                keys: Sequence[str], predict: Callable[[np.ndarray], np.ndarray],
                n_samples: int = 2048, seed: int = 42) -> DataFrame:
    """One output row per explained row and feature: (keys..., feature, value, shap)."""
    features = list(features)
    masks = coalitions(len(features), n_samples, seed)
    key_types = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_types}, feature string, value double, shap double"

    def run(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            x = pdf[features].to_numpy(dtype="float64")
            out = []
            for r in range(len(pdf)):
                phi, _ = kernel_shap_row(x[r], background, masks, predict)
                key = [pdf[k].iloc[r] for k in keys]
                out += [(*key, f, float(x[r, i]), float(phi[i])) for i, f in enumerate(features)]
            yield pd.DataFrame(out, columns=[*keys, "feature", "value", "shap"])

    return rows.select(*keys, *features).mapInPandas(run, schema)
