"""Per-entity time-series operators.

Every operator works over `Window.partitionBy(key).orderBy(order)`, so a series
is processed where its rows are co-located after one hash exchange on the key.
Chained operators on the same key and order reuse that exchange and sort.
Frames count rows, not calendar days: a missing day is simply not a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def series_window(key: str | Sequence[str], order: str | Sequence[str]):
    return Window.partitionBy(*_cols(key)).orderBy(*_cols(order))


def infer_year(df: DataFrame, key, order, col: str = "dates",
               start_year: int = 2020, out: str | None = None,
               lines_per_chunk: int | None = None, chunk_col: str | None = None
               ) -> DataFrame:
    """Complete year-less `d MMMM` strings into dates.

    Per key in `order`, the year starts at `start_year` and rises by one at each
    row whose month is January while the previous row's month is December.
    Unparseable text raises, as the session's ANSI mode dictates.

    With `lines_per_chunk` (an integral `order` such as a line number) the scan
    runs in two levels, so no task holds a whole series: rollovers are counted
    inside each (key, order range); a summary row per range (first month, last
    month, rollovers) gives every range its offset, including a rollover across
    the range boundary, by a window over the ranges of a key; the offsets are
    joined back. The result equals the single-window scan. `chunk_col` names an
    existing range column instead (one whose ranges follow `order`), so that
    earlier windows over the same ranges share the exchange.
    """
    out = out or col
    month = F.element_at(F.split(F.col(col), " "), 2)
    keys = _cols(key)
    if not lines_per_chunk and not chunk_col:
        w = series_window(keys, order)
        rolled = (month == F.lit("January")) & (F.lag(month, 1).over(w) == F.lit("December"))
        year = F.lit(start_year) + F.sum(rolled.cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(
            out, F.to_date(F.concat_ws(" ", F.col(col), year.cast("string")), "d MMMM yyyy"))

    chunk = F.col(chunk_col) if chunk_col else F.floor(F.col(order) / F.lit(lines_per_chunk))
    staged = df.withColumn("_chunk", chunk).withColumn("_month", month)
    w = Window.partitionBy(*keys, "_chunk").orderBy(order)
    rolled = ((F.col("_month") == F.lit("January"))
              & (F.lag("_month", 1).over(w) == F.lit("December")))
    local = (staged.withColumn("_roll", F.coalesce(rolled, F.lit(False)).cast("int"))
                   .withColumn("_local", F.sum("_roll").over(
                       w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    ranges = (local.groupBy(*keys, "_chunk")
                   .agg(F.min_by("_month", F.col(order)).alias("_first"),
                        F.max_by("_month", F.col(order)).alias("_last"),
                        F.sum("_roll").alias("_rolls")))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    boundary = ((F.col("_first") == F.lit("January"))
                & (F.lag("_last", 1).over(across) == F.lit("December")))
    ranges = ranges.withColumn("_edge", F.coalesce(boundary, F.lit(False)).cast("int"))
    offsets = ranges.select(
        *keys, "_chunk",
        (F.coalesce(F.sum(F.col("_rolls") + F.col("_edge")).over(
            across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         + F.col("_edge")).alias("_offset"))
    year = F.lit(start_year) + F.col("_offset") + F.col("_local")
    dated = F.to_date(F.concat_ws(" ", F.col(col), year.cast("string")), "d MMMM yyyy")
    return (local.join(offsets, [*keys, "_chunk"])
                 .select(*[dated.alias(c) if c == out else F.col(c) for c in df.columns],
                         *([dated.alias(out)] if out not in df.columns else [])))


def running_max(df: DataFrame, key, order, col: str,
                only: Sequence[str] | None = None, key_col: str | None = None
                ) -> DataFrame:
    """Make `col` non-decreasing along each key by a running maximum.

    Null inputs stay null. With `only`, just the listed key values change.
    """
    w = series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new = F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.max(col).over(w))
    if only is not None:
        selector = F.col(key_col or _cols(key)[0]).isin(list(only))
        new = F.when(selector, new).otherwise(F.col(col))
    return df.withColumn(col, new.cast(df.schema[col].dataType))


def repair_negatives(df: DataFrame, key, order, col: str, radius: int = 2) -> DataFrame:
    """Replace each negative value by the mean of up to `radius` rows either side.

    Neighbours are the original values, negatives and all, so a repaired value
    can stay negative; a negative with no non-null neighbour becomes null.
    """
    w = series_window(key, order).rowsBetween(-radius, radius)
    x = F.col(col)
    neighbours_mean = F.try_divide(F.sum(x).over(w) - x, F.count(x).over(w) - F.lit(1))
    return df.withColumn(col, F.when(x < 0, neighbours_mean).otherwise(x))


def running_total(df: DataFrame, key, order, col: str, out: str | None = None) -> DataFrame:
    """Cumulative sum of `col` along each key; null inputs stay null."""
    w = series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col(col)
    return df.withColumn(out or col, F.when(x.isNull(), F.lit(None)).otherwise(F.sum(x).over(w)))


def lead_target(df: DataFrame, key, order, col: str, horizon: int = 1,
                out: str = "target", drop_unlabelled: bool = True) -> DataFrame:
    """Label each row with the value `horizon` rows later; drop unlabelled rows."""
    w = series_window(key, order)
    labelled = df.withColumn(out, F.lead(F.col(col), horizon).over(w))
    return labelled.where(F.col(out).isNotNull()) if drop_unlabelled else labelled


def count_decreases(df: DataFrame, key, order, col: str, out: str = "decreases") -> DataFrame:
    """Per key, count rows whose value exceeds the next row's; keys with 0 stay."""
    w = series_window(key, order)
    falls = F.col(col) > F.lead(F.col(col), 1).over(w)
    return (df.select(*_cols(key), falls.alias("_falls"))
              .groupBy(*_cols(key))
              .agg(F.count_if(F.coalesce(F.col("_falls"), F.lit(False))).alias(out)))


def log1p_series(value: Column) -> Column:
    """Natural log of 1 + x, null where x is null or at most -1."""
    return F.when(value > -1, F.log1p(value))
