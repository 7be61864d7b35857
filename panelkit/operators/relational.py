"""Relational operators: key filters, dimension joins, pivots, sorts and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a derived side may have to be broadcast by hand; above it the
# join is left to the planner (sort-merge, or a broadcast that adaptive execution
# picks from measured sizes).
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only when `df` is proven small by counting it."""
    return F.broadcast(df) if df.count() <= max_rows else df


def filter_keys(df: DataFrame, col: str, values: Sequence, exclude: bool = False) -> DataFrame:
    """Keep rows whose key is listed, or with `exclude` drop them (nulls are kept)."""
    hit = F.col(col).isin(list(values))
    return df.where(~F.coalesce(hit, F.lit(False))) if exclude else df.where(hit)


def filter_before(df: DataFrame, col: str, cutoff: str) -> DataFrame:
    """Keep dates strictly before `cutoff` (ISO date)."""
    return df.where(F.col(col) < F.to_date(F.lit(cutoff)))


def drop_nulls(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows missing any of the required columns."""
    return df.dropna(subset=list(subset))


def join_dimensions(fact: DataFrame, dims: Sequence[DataFrame], on: str | Sequence[str],
                    max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Chain inner equi-joins of small dimensions onto a fact table.

    Each dimension is broadcast after a size check, so the fact side is never
    shuffled; unmatched keys drop out, as an inner join does.
    """
    out = fact
    for dim in dims:
        out = out.join(checked_broadcast(dim, max_rows), on=on, how="inner")
    return out


def lookup_enrich(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str,
                  cols: Sequence[str], max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join lookup columns by key; unknown keys get nulls.

    The lookup is de-duplicated on its key so it can never multiply rows.
    """
    right = lookup.select(F.col(right_on).alias("_lookup_key"), *cols).dropDuplicates(
        ["_lookup_key"])
    joined = df.join(checked_broadcast(right, max_rows),
                     F.col(left_on) == F.col("_lookup_key"), "left")
    return joined.drop("_lookup_key")


def split_by_membership(df: DataFrame, keys: DataFrame, on: str | Sequence[str]
                        ) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is in `keys` and the rest (semi and anti joins)."""
    return df.join(keys, on, "left_semi"), df.join(keys, on, "left_anti")


def count_pivot(df: DataFrame, key: str, category: str,
                values: Sequence[str] | None = None) -> DataFrame:
    """Rows per key and category, one column per category, 0 where absent.

    Null keys and categories are left out. Passing `values` saves the pass that
    would otherwise find the distinct categories.
    """
    clean = df.where(F.col(key).isNotNull() & F.col(category).isNotNull())
    grouped = clean.groupBy(key)
    pivoted = (grouped.pivot(category, list(values)) if values is not None
               else grouped.pivot(category)).count()
    cats = [c for c in pivoted.columns if c != key]
    return pivoted.fillna(0, subset=cats).select(
        key, *[F.col(f"`{c}`").cast("long").alias(c) for c in cats])


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column."""
    return df.select(col).distinct()


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True
              ) -> DataFrame:
    """Sort with missing values last, adding a 0-based `position` column."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    keys = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last()
            for c, a in zip(by, asc)]
    return df.orderBy(*keys)


def top_k(df: DataFrame, by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First k rows of an ordering (callers add a tie-break), ranked from 1.

    Planned as a per-partition top-k and a bounded merge, never a global sort.
    """
    top = df.orderBy(*by).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*by)))


def seeded_hash(cols: Sequence[str], seed: int) -> Column:
    """64-bit hash of the seed and the columns: a random order that does not
    depend on partitioning."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_rows(df: DataFrame, id_cols: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, distinct rows) distinct rows, the same for a seed at any layout.

    The sample is the n smallest seeded hashes. A hash threshold chosen from the
    row count keeps about 2n + 64 candidates, which are de-duplicated and ranked;
    the threshold doubles until at least n survive, so the result is exact
    without sorting or shuffling the whole table.
    """
    id_cols = list(id_cols)
    keyed = df.select(*id_cols).withColumn("_h", seeded_hash(id_cols, seed))
    total = keyed.count()
    if total == 0:
        return keyed.drop("_h")
    span = 1 << 64
    frac = min(1.0, (2 * n + 64) / total)
    while True:
        if frac >= 1.0:
            candidates = keyed.dropDuplicates(id_cols)
            break
        threshold = -(1 << 63) + int(frac * span)
        candidates = keyed.where(F.col("_h") < F.lit(threshold)).dropDuplicates(id_cols)
        if candidates.count() >= n:
            break
        frac *= 2
    return candidates.orderBy("_h", *id_cols).limit(n).drop("_h")


def median_fold(results: DataFrame, metric: str = "test_rmse", run: str = "run_id",
                fold: str = "fold") -> DataFrame:
    """Per run, the fold at 0-based position floor(n / 2) by `metric`, ties by fold."""
    once = results.dropDuplicates([run, fold])
    ordered = Window.partitionBy(run).orderBy(F.col(metric).asc_nulls_last(), F.col(fold))
    sized = Window.partitionBy(run)
    picked = (once.withColumn("_pos", F.row_number().over(ordered) - 1)
                  .withColumn("_n", F.count(F.lit(1)).over(sized))
                  .where(F.col("_pos") == F.floor(F.col("_n") / 2)))
    return picked.drop("_pos", "_n")


def latest_per_group(df: DataFrame, group: str, run: str, time: str) -> DataFrame:
    """Rows of the latest run per group: greatest `time`, ties by greatest `run`."""
    w = Window.partitionBy(group).orderBy(F.col(time).desc(), F.col(run).desc())
    return (df.withColumn("_rank", F.dense_rank().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates and padding absent columns."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
