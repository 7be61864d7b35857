"""The district x day panel: cleaning the raw daily feed and panel-level reports.

The raw feed arrives as file lines: `seq` is the line number, a re-sent line is an
exact copy of an earlier one, and `dates` carries no year. Cleaning runs as one
window pipeline partitioned by district and ordered by `seq` (one exchange, one
sort), then is written as a stage table that every later job reads with filter
and column pushdown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators import impute, series
from panelkit.operators.relational import checked_broadcast
from panelkit.sources.stages import cached_stage, stage_path
from panelkit.sources.tables import read_table, table_path

# The 13 daily and cumulative measures of the feed, in feed order.
METRICS = [
    "cum_positive_cases", "cum_positivity_rate", "daily_positive_cases",
    "cum_recovered", "daily_recovered", "cum_deceased", "daily_deceased",
    "daily_positivity_rate", "daily_tests", "cum_tests", "test_per_million",
    "daily_cases_per_million", "daily_tests_per_million",
]
SUBTOTAL_STATE = "All Regions"
CUTOFF_DATE = "2021-08-13"
START_YEAR = 2020
# Feed lines per range of the two-level series scans: a district's lines are
# processed in ranges of at most this many line numbers.
LINES_PER_CHUNK = 1 << 20


def drop_resent_lines(df: DataFrame, key="district", order: str = "seq") -> DataFrame:
    """Keep one row of each re-sent line (rows equal in `order` are exact copies).

    Copies share their key, so they sit next to each other in the series window
    and the lag test needs no extra exchange.
    """
    w = series.series_window(key, order)
    again = F.lag(F.col(order), 1).over(w) == F.col(order)
    return (df.withColumn("_resent", F.coalesce(again, F.lit(False)))
              .where(~F.col("_resent")).drop("_resent"))


def clean_daily_metrics(raw: DataFrame, subtotal_state: str = SUBTOTAL_STATE,
                        cutoff: str = CUTOFF_DATE, start_year: int = START_YEAR,
                        lines_per_chunk: int | None = LINES_PER_CHUNK) -> DataFrame:
    """Dated panel from the raw feed.

    Re-sent lines are kept once; per district the year is inferred from the
    December-to-January rollovers in line order (in ranges of `lines_per_chunk`
    line numbers, so a district never needs one whole-series task); subtotal rows are removed; null
    measures become 0; days on or after `cutoff` are cut. Negative values stay.
    """
    df = raw.select("state", "district", "dates", "seq", *METRICS)
    if lines_per_chunk:
        # Both scans run per (district, line range) over one shared exchange;
        # copies of a line share its number and so its range.
        df = df.withColumn("_chunk", F.floor(F.col("seq") / F.lit(lines_per_chunk)))
        df = drop_resent_lines(df, ["district", "_chunk"], "seq")
        df = series.infer_year(df, "district", "seq", "dates", start_year=start_year,
                               chunk_col="_chunk")
    else:
        df = drop_resent_lines(df, "district", "seq")
        df = series.infer_year(df, "district", "seq", "dates", start_year=start_year)
    df = df.where(~F.col("state").eqNullSafe(F.lit(subtotal_state)))
    df = df.fillna(0.0, subset=METRICS)
    df = df.where(F.col("dates") < F.to_date(F.lit(cutoff)))
    return df.select("state", "district", "dates",
                     *[F.col(m).cast("double").alias(m) for m in METRICS])


def clean_daily_metrics_job(spark: SparkSession, data_dir: str, refresh: bool = False
                            ) -> DataFrame:
    """Cleaned panel, written once as a stage table and reused until refreshed."""
    source = table_path(data_dir, "daily_metrics")
    path = stage_path(spark, "clean_daily_metrics", source)
    return cached_stage(spark, path,
                        lambda: clean_daily_metrics(read_table(spark, data_dir, "daily_metrics")),
                        refresh=refresh)


CLEAN_DAILY_METRICS_SQL = """
WITH once AS (
    SELECT DISTINCT ON (seq) * FROM daily_metrics
), months AS (
    SELECT *, split_part(dates, ' ', 2) AS mon,
           lag(split_part(dates, ' ', 2)) OVER (PARTITION BY district ORDER BY seq) AS prev_mon
    FROM once
), years AS (
    SELECT *, 2020 + sum(CASE WHEN mon = 'January' AND prev_mon = 'December' THEN 1 ELSE 0 END)
               OVER (PARTITION BY district ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS yr
    FROM months
), dated AS (
    SELECT *, CAST(strptime(dates || ' ' || CAST(yr AS VARCHAR), '%d %B %Y') AS DATE) AS day
    FROM years
)
SELECT state, district, day AS dates,
       coalesce(cum_positive_cases, 0) AS cum_positive_cases,
       coalesce(cum_positivity_rate, 0) AS cum_positivity_rate,
       coalesce(daily_positive_cases, 0) AS daily_positive_cases,
       coalesce(cum_recovered, 0) AS cum_recovered,
       coalesce(daily_recovered, 0) AS daily_recovered,
       coalesce(cum_deceased, 0) AS cum_deceased,
       coalesce(daily_deceased, 0) AS daily_deceased,
       coalesce(daily_positivity_rate, 0) AS daily_positivity_rate,
       coalesce(daily_tests, 0) AS daily_tests,
       coalesce(cum_tests, 0) AS cum_tests,
       coalesce(test_per_million, 0) AS test_per_million,
       coalesce(daily_cases_per_million, 0) AS daily_cases_per_million,
       coalesce(daily_tests_per_million, 0) AS daily_tests_per_million
FROM dated
WHERE state IS DISTINCT FROM 'All Regions' AND day < DATE '2021-08-13'
"""

# The cleaned panel as a view, for the reports below that start from it.
_CLEAN_PANEL_CTE = "WITH clean AS (" + CLEAN_DAILY_METRICS_SQL + ")\n"


# ----------------------------------------------------------------------------
# Reports over the cleaned panel
# ----------------------------------------------------------------------------

def negative_rows(panel: DataFrame, col: str = "daily_positive_cases") -> DataFrame:
    """Rows with an impossible negative daily count; nulls are not negative."""
    return panel.where(F.col(col) < 0).select("district", "state", "dates", col)


def negative_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_rows(clean_daily_metrics_job(spark, data_dir))


NEGATIVE_ROWS_SQL = _CLEAN_PANEL_CTE + """
SELECT district, state, dates, daily_positive_cases FROM clean WHERE daily_positive_cases < 0
"""


def count_decreases_job(spark: SparkSession, data_dir: str,
                        col: str = "cum_positive_cases") -> DataFrame:
    """Per district, how often the cumulative series falls from one day to the next."""
    panel = clean_daily_metrics_job(spark, data_dir)
    return series.count_decreases(panel, "district", "dates", col)


COUNT_DECREASES_SQL = _CLEAN_PANEL_CTE + """
SELECT district, CAST(count(*) FILTER (WHERE cum_positive_cases > nxt) AS BIGINT) AS decreases
FROM (SELECT district, cum_positive_cases,
             lead(cum_positive_cases) OVER (PARTITION BY district ORDER BY dates) AS nxt
      FROM clean) t
GROUP BY district
"""


def running_max_job(spark: SparkSession, data_dir: str, col: str = "cum_positive_cases",
                    districts: Sequence[str] | None = None) -> DataFrame:
    """Running maximum of a cumulative series for chosen districts (default all)."""
    panel = clean_daily_metrics_job(spark, data_dir).select("district", "dates", col)
    return series.running_max(panel, "district", "dates", col, only=districts,
                              key_col="district")


RUNNING_MAX_SQL = _CLEAN_PANEL_CTE + """
SELECT district, dates,
       CASE WHEN cum_positive_cases IS NULL THEN NULL
            ELSE max(cum_positive_cases) OVER (PARTITION BY district ORDER BY dates
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_positive_cases
FROM clean
"""


def update_rows(df: DataFrame, patch: DataFrame, on: Sequence[str],
                cols: Sequence[str] | None = None) -> DataFrame:
    """Overwrite cells of `df` from a keyed patch; null patch cells change nothing.

    Unmatched patch rows are ignored. The patch is de-duplicated on its key first
    so a patch can never multiply rows.
    """
    on = list(on)
    cols = [c for c in (cols or patch.columns) if c not in on and c in df.columns]
    p = patch.select(*on, *[F.col(c).alias(f"_patch_{c}") for c in cols]).dropDuplicates(on)
    joined = df.join(p, on=on, how="left")
    return joined.select(
        *[F.coalesce(F.col(f"_patch_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
          for c in df.columns])


def patch_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel with its case count patched from the running-maximum repair."""
    panel = clean_daily_metrics_job(spark, data_dir).select("district", "dates",
                                                            "cum_positive_cases")
    patch = running_max_job(spark, data_dir)
    return update_rows(panel, patch, ["district", "dates"], ["cum_positive_cases"])


PATCH_ROWS_SQL = _CLEAN_PANEL_CTE + """
, patch AS (
    SELECT district, dates,
           CASE WHEN cum_positive_cases IS NULL THEN NULL
                ELSE max(cum_positive_cases) OVER (PARTITION BY district ORDER BY dates
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS v
    FROM clean)
SELECT c.district, c.dates, coalesce(p.v, c.cum_positive_cases) AS cum_positive_cases
FROM clean c LEFT JOIN patch p ON c.district = p.district AND c.dates = p.dates
"""


def log_trend_series_job(spark: SparkSession, data_dir: str,
                         col: str = "daily_positive_cases") -> DataFrame:
    """Per-district trend rows of a series, raw and as log(1 + x)."""
    panel = clean_daily_metrics_job(spark, data_dir)
    return panel.select("district", "dates", F.col(col).alias("value"),
                        series.log1p_series(F.col(col)).alias("log1p"))


LOG_TREND_SERIES_SQL = _CLEAN_PANEL_CTE + """
SELECT district, dates, daily_positive_cases AS value,
       CASE WHEN daily_positive_cases > -1 THEN ln(1 + daily_positive_cases) END AS log1p
FROM clean
"""


def distinct_regions(df: DataFrame, col: str = "state", entity: str = "district") -> DataFrame:
    """Distinct values of `col` with their row count and distinct entity count."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"),
                               F.count_distinct(entity).alias("districts"))


def distinct_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "daily_metrics", ["state", "district"])
    return distinct_regions(raw)


DISTINCT_REGIONS_SQL = """
SELECT state, count(*) AS rows, count(DISTINCT district) AS districts
FROM daily_metrics GROUP BY state
"""


def top_k_latest(panel: DataFrame, k: int = 10, key: str = "district",
                 order: str = "dates", value: str = "cum_positive_cases",
                 carry: Sequence[str] = ("state",)) -> DataFrame:
    """The k keys with the highest value on their latest date (nulls last).

    A partial aggregate per key (`max_by`) then a bounded top-k merge; no global sort.
    """
    latest = panel.groupBy(key).agg(
        F.max_by(F.col(value), F.col(order)).alias(value),
        *[F.max_by(F.col(c), F.col(order)).alias(c) for c in carry])
    top = latest.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key, *carry, value)


def top_k_districts_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_k_latest(clean_daily_metrics_job(spark, data_dir), k)


TOP_K_DISTRICTS_SQL = _CLEAN_PANEL_CTE + """
, latest AS (
    SELECT district, arg_max(cum_positive_cases, dates) AS cum_positive_cases,
           arg_max(state, dates) AS state
    FROM clean GROUP BY district)
SELECT CAST(row_number() OVER (ORDER BY cum_positive_cases DESC NULLS LAST, district) AS INTEGER)
       AS rank, district, state, cum_positive_cases
FROM latest ORDER BY rank LIMIT 10
"""


def sample_rows_job(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42
                    ) -> DataFrame:
    """Exactly n distinct feed lines, reproducible for a seed at any partitioning."""
    from panelkit.operators.relational import sample_rows
    raw = read_table(spark, data_dir, "daily_metrics", ["seq", "district"])
    return sample_rows(raw, ["seq", "district"], n, seed)


# ----------------------------------------------------------------------------
# Neighbour repair of the raw feed
# ----------------------------------------------------------------------------

# Metrics whose gaps the neighbour repair fills; distances use all 13 METRICS.
KNN_TARGETS = ["cum_positive_cases", "daily_positive_cases", "daily_tests"]
KNN_NEIGHBOURS = 5


def feed_lines_once(raw: DataFrame, subtotal_state: str = SUBTOTAL_STATE) -> DataFrame:
    """Raw feed lines with re-sent copies kept once and subtotal rows removed.

    Copies are exact and share `seq`, so the de-duplication is a map-side
    combined aggregate on `seq`; no ordering is needed.
    """
    once = raw.select("seq", "state", "district", *METRICS).dropDuplicates(["seq"])
    return once.where(~F.col("state").eqNullSafe(F.lit(subtotal_state)))


def panel_knn_impute(lines: DataFrame, k: int = KNN_NEIGHBOURS) -> DataFrame:
    """Fill gaps in the case and test metrics from the k nearest lines of the same state.

    Works on the de-duplicated feed lines, before zero filling, so that a missing
    count is repaired from lines of the same state that look alike over all 13
    metrics. A line that shares no metric with any other takes the state's mean.
    One row per feed line.
    """
    filled = impute.banded_knn_impute(lines, "seq", "state", METRICS, KNN_TARGETS, k=k)
    means = lines.groupBy("state").agg(*[F.avg(c).alias(f"_mean_{c}") for c in KNN_TARGETS])
    return filled.join(checked_broadcast(means), "state", "left").select(
        "seq", "district", *[F.coalesce(F.col(c).cast("double"), f"_mean_{c}").alias(c)
                             for c in KNN_TARGETS])


def panel_knn_impute_job(spark: SparkSession, data_dir: str, refresh: bool = False
                         ) -> DataFrame:
    """Neighbour repair; the de-duplicated lines are written once as a stage table
    because the search reads them five times (sizes, receivers, donors, pass-through)."""
    source = table_path(data_dir, "daily_metrics")
    lines = cached_stage(spark, stage_path(spark, "feed_lines_once", source),
                         lambda: feed_lines_once(read_table(
                             spark, data_dir, "daily_metrics",
                             ["seq", "state", "district", *METRICS])),
                         refresh=refresh)
    return panel_knn_impute(lines)


def _knn_sql() -> str:
    shared = " + ".join(f"(CASE WHEN r.{m} IS NOT NULL AND d.{m} IS NOT NULL THEN 1 ELSE 0 END)"
                        for m in METRICS)
    squares = " + ".join(f"coalesce((r.{m} - d.{m}) * (r.{m} - d.{m}), 0)" for m in METRICS)
    cells = "\n    UNION ALL ".join(
        f"SELECT seq, state, '{t}' AS col FROM once WHERE {t} IS NULL" for t in KNN_TARGETS)
    value = " ".join(f"WHEN '{t}' THEN d.{t}" for t in KNN_TARGETS)
    pivot = ",\n       ".join(
        f"coalesce(o.{t}, max(CASE WHEN f.col = '{t}' THEN f.fill END), max(m.{t})) AS {t}"
        for t in KNN_TARGETS)
    return f"""
WITH once AS (
    SELECT DISTINCT ON (seq) * FROM daily_metrics WHERE state <> 'All Regions'
), cells AS (
    {cells}
), pairs AS (
    SELECT c.seq AS r_seq, c.col, d.seq AS d_seq, CASE c.col {value} END AS v,
           {shared} AS q,
           {squares} AS ssd
    FROM cells c JOIN once r ON r.seq = c.seq
    JOIN once d ON d.state = c.state AND d.seq <> c.seq
), ranked AS (
    SELECT r_seq, col, v, row_number() OVER (
               PARTITION BY r_seq, col ORDER BY sqrt(CAST({len(METRICS)} AS DOUBLE) / q * ssd), d_seq) AS rk
    FROM pairs WHERE v IS NOT NULL AND q > 0
), fills AS (
    SELECT r_seq, col, avg(v) AS fill FROM ranked WHERE rk <= {KNN_NEIGHBOURS} GROUP BY r_seq, col
), means AS (
    SELECT state, {", ".join(f"avg({t}) AS {t}" for t in KNN_TARGETS)} FROM once GROUP BY state
)
SELECT o.seq, o.district,
       {pivot}
FROM once o LEFT JOIN fills f ON f.r_seq = o.seq LEFT JOIN means m ON m.state = o.state
GROUP BY o.seq, o.district, {", ".join(f"o.{t}" for t in KNN_TARGETS)}
"""


# Brute-force statement of the neighbour repair: every receiver cell against
# every donor of its state, ranked by distance then seq.
PANEL_KNN_IMPUTE_SQL = _knn_sql()
