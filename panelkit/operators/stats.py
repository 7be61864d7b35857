"""Column statistics computed as single Spark aggregates.

Only statistics come back to the Spark driver: counts, sums and cross-products
of a few dozen columns, never rows. Sums are taken about a pilot centre (a first
cheap aggregate) so that covariances do not lose precision to cancellation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType)


def qcol(name: str) -> Column:
    """Column by exact name, whatever characters it holds."""
    return F.col(f"`{name}`")


def column_summary(df: DataFrame, cols: Sequence[str]) -> dict:
    """Row count, and per column the non-null count and mean, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = qcol(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}")]
    row = df.agg(*aggs).collect()[0]
    return {"rows": row["_rows"],
            "count": [row[f"n{i}"] for i in range(len(cols))],
            "mean": [row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
                     for i in range(len(cols))]}


def _zero_var(var: float, centre: float) -> bool:
    return var <= 1e-24 * max(1.0, centre * centre)


def pearson(n, sa, sb, saa, sbb, sab, ca=0.0, cb=0.0):
    """Pearson r from sums about pilot centres; None when undefined."""
    if n is None or n < 2 or None in (sa, sb, saa, sbb, sab):
        return None
    va = saa / n - (sa / n) ** 2
    vb = sbb / n - (sb / n) ** 2
    if _zero_var(va, ca) or _zero_var(vb, cb):
        return None
    r = (sab / n - (sa / n) * (sb / n)) / math.sqrt(va * vb)
    return float(max(-1.0, min(1.0, r)))


def moment_matrices(df: DataFrame, cols: Sequence[Column], centres: Sequence[float],
                    group: Column | None = None, masks: bool = True) -> dict:
    """Per group, cross-product matrices of centred columns, summed over all rows.

    With D the centred values (nulls as 0) and M the non-null indicators, each
    task multiplies its Arrow batches with NumPy into n, D'1, D'D and, with
    `masks`, M'M, D'M and (D*D)'M; a grouped sum of the matrix entries then adds
    the partials of all tasks. Only one set of p x p matrices per group reaches
    the Spark driver, whatever the row count, and each task's work is a few
    matrix products rather than thousands of aggregate expressions.
    Returns {group value: {"n", "s", "dd", "mm", "dm", "d2m"}} (group None = all rows).
    """
    import pandas as pd

    p = len(cols)
    centres = [float(c) for c in centres]
    g = (group.cast("long") if group is not None else F.lit(None).cast("long")).alias("_g")
    data = df.select(g, *[c.cast("double").alias(f"_c{i}") for i, c in enumerate(cols)])
    names = ["dd", "mm", "dm", "d2m"] if masks else ["dd"]

    def partials(batches):
        acc: dict = {}
        for pdf in batches:
            for gv, part in (pdf.groupby("_g", dropna=False) if len(pdf) else []):
                raw = part[[f"_c{i}" for i in range(p)]].to_numpy(dtype="float64")
                present = ~np.isnan(raw)
                d = np.where(present, raw - np.asarray(centres), 0.0)
                key = None if pd.isna(gv) else int(gv)
                st = acc.setdefault(key, {"n": 0.0, "s": np.zeros(p),
                                          **{k: np.zeros((p, p)) for k in names}})
                st["n"] += len(raw)
                st["s"] += d.sum(axis=0)
                st["dd"] += d.T @ d
                if masks:
                    m = present.astype("float64")
                    st["mm"] += m.T @ m
                    st["dm"] += d.T @ m
                    st["d2m"] += (d * d).T @ m
        rows = []
        for key, st in acc.items():
            rows.append((key, "n", 0, 0, st["n"]))
            rows += [(key, "s", i, 0, float(v)) for i, v in enumerate(st["s"])]
            for k in names:
                ii, jj = np.nonzero(st[k] != 0)
                rows += [(key, k, int(i), int(j), float(st[k][i, j])) for i, j in zip(ii, jj)]
        if rows:
            yield pd.DataFrame(rows, columns=["g", "stat", "i", "j", "v"])

    schema = "g long, stat string, i int, j int, v double"
    summed = (data.mapInPandas(partials, schema)
                  .groupBy("g", "stat", "i", "j").agg(F.sum("v").alias("v")).collect())
    out: dict = {}
    for r in summed:
        st = out.setdefault(r["g"], {"n": 0.0, "s": np.zeros(p),
                                     **{k: np.zeros((p, p)) for k in names}})
        if r["stat"] == "n":
            st["n"] = r["v"]
        elif r["stat"] == "s":
            st["s"][r["i"]] = r["v"]
        else:
            st[r["stat"]][r["i"], r["j"]] = r["v"]
    return out


def pairwise_correlations(df: DataFrame, cols: Sequence[str],
                          pairs: Sequence[tuple[int, int]] | None = None) -> dict:
    """Pearson r and n over pairwise-complete rows for column index pairs.

    One cheap aggregate gives pilot centres (the means); one pass of moment
    matrices gives, for every pair at once, the count and sums over the rows
    where both are present. Returns {(i, j): (r, n)}.
    """
    cols = list(cols)
    p = len(cols)
    if pairs is None:
        pairs = [(i, j) for i in range(p) for j in range(i + 1, p)]
    centre = column_summary(df, cols)["mean"]
    mats = moment_matrices(df, [qcol(c) for c in cols], centre).get(None)
    out = {}
    for i, j in pairs:
        if mats is None:
            out[(i, j)] = (None, 0)
            continue
        n = mats["mm"][i, j]
        sa, sb = mats["dm"][i, j], mats["dm"][j, i]
        saa, sbb = mats["d2m"][i, j], mats["d2m"][j, i]
        r = pearson(n, sa, sb, saa, sbb, mats["dd"][i, j], centre[i], centre[j]) if n else None
        out[(i, j)] = (r, int(round(n)))
    return out


CORRELATION_SCHEMA = StructType([
    StructField("col_a", StringType()), StructField("col_b", StringType()),
    StructField("r", DoubleType()), StructField("n", LongType())])


def correlation_matrix(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair of distinct columns with r and n over pairwise-complete rows."""
    cols = list(cols)
    stats = pairwise_correlations(df, cols)
    rows = []
    for (i, j), (r, n) in stats.items():
        rows.append((cols[i], cols[j], r, n))
        rows.append((cols[j], cols[i], r, n))
    return spark.createDataFrame(rows, CORRELATION_SCHEMA)


def f_score(r: float | None, n: int) -> float | None:
    """Univariate regression F statistic r^2 / (1 - r^2) * (n - 2)."""
    if r is None or n < 3:
        return None
    if abs(r) >= 1.0:
        return math.inf
    return float(r * r / (1.0 - r * r) * (n - 2))


@dataclass
class GramStats:
    """Sums about centres `c` (features) and `cy` (label) over n rows."""
    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float
    c: np.ndarray
    cy: float

    def __add__(self, other: "GramStats") -> "GramStats":
        return GramStats(self.n + other.n, self.sx + other.sx, self.sy + other.sy,
                         self.sxx + other.sxx, self.sxy + other.sxy, self.syy + other.syy,
                         self.c, self.cy)

    def __sub__(self, other: "GramStats") -> "GramStats":
        return GramStats(self.n - other.n, self.sx - other.sx, self.sy - other.sy,
                         self.sxx - other.sxx, self.sxy - other.sxy, self.syy - other.syy,
                         self.c, self.cy)

    def mean(self) -> np.ndarray:
        return self.c + self.sx / self.n

    def ymean(self) -> float:
        return self.cy + self.sy / self.n

    def cov(self) -> np.ndarray:
        m = self.sx / self.n
        return self.sxx / self.n - np.outer(m, m)

    def cov_y(self) -> np.ndarray:
        return self.sxy / self.n - (self.sx / self.n) * (self.sy / self.n)


def gram_by_group(df: DataFrame, features: Sequence[Column], label: Column,
                  centres: Sequence[float], label_centre: float,
                  group: Column | None = None) -> dict:
    """Cross-product sums of features and label per group, in one pass.

    Rows with a null label are skipped; null features count as the centre.
    Returns {group value: GramStats}; the whole table is group None.
    """
    p = len(features)
    base = df.where(label.isNotNull())
    mats = moment_matrices(base, [*features, label], [*centres, label_centre], group,
                           masks=False)
    out = {}
    for g, st in mats.items():
        dd, s = st["dd"], st["s"]
        out[g] = GramStats(float(st["n"]), s[:p].copy(), float(s[p]), dd[:p, :p].copy(),
                           dd[:p, p].copy(), float(dd[p, p]),
                           np.asarray(centres, dtype=float), label_centre)
    return out


PROFILE_SCHEMA = StructType([
    StructField("column_name", StringType()), StructField("data_type", StringType()),
    StructField("rows", LongType()), StructField("nulls", LongType()),
    StructField("empty_strings", LongType())])


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type name, rows, nulls and values equal to the empty string.

    One aggregate over the table, then the single result row is unpivoted.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = qcol(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        empty = F.count_if(c == F.lit("")) if isinstance(f.dataType, StringType) else F.lit(0)
        aggs.append(empty.cast("long").alias(f"e{i}"))
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("_rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"e{i}").alias("empty_strings"))
        for i, f in enumerate(fields)])
    return one.select(F.explode(entries).alias("e")).select("e.*")


def label_summary(df: DataFrame, label: str = "target") -> DataFrame:
    """Share of zeros (percent of non-null rows), mean, sample std and n."""
    y = qcol(label).cast("double")
    n = F.count(y)
    return df.agg(n.alias("n"),
                  F.try_divide(F.lit(100.0) * F.count_if(y == 0), n).alias("pct_zero"),
                  F.avg(y).alias("mean"), F.stddev_samp(y).alias("stddev"))



def profile_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw per-patient line list."""
    from panelkit.sources.tables import read_table
    return profile_columns(read_table(spark, data_dir, "case_line_list"))


# The raw line list's columns, all text, so each profile row has type 'string'.
LINE_LIST_COLUMNS = [
    "patient_number", "state_patient_number", "date_announced", "estimated_onset_date",
    "age_bracket", "gender", "detected_city", "detected_district", "detected_state",
    "state_code", "current_status", "notes", "contracted_from_which_patient_suspected",
    "nationality", "type_of_transmission", "status_change_date", "source_1", "source_2",
    "backup_notes", "extra",
]

PROFILE_COLUMNS_SQL = f"""
SELECT column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value = '') AS empty_strings
FROM case_line_list
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(LINE_LIST_COLUMNS)}))
GROUP BY column_name
"""
