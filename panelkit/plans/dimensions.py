"""State dimensions, the merged panel and the training table.

Three state-level dimensions describe each panel state: a socio-economic profile,
public health facilities and approved testing labs. Each is cleaned to one row per
state key and joined to the district panel by exact state name. Dimensions are
bounded (one row per state spelling), so they are broadcast after a size check
and the panel is never shuffled for the joins.

The training table repairs each district's case series, labels every row with
the next day's cumulative count and keeps the measures that are not leaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.scalar import normalize_key, ratio, sentinel_to_null
from panelkit.operators import series
from panelkit.operators.impute import knn_impute
from panelkit.operators.relational import checked_broadcast, count_pivot, join_dimensions
from panelkit.plans.panel import clean_daily_metrics_job
from panelkit.sources.stages import cached_stage, stage_path
from panelkit.sources.tables import read_with_position, table_path

# Socio-economic profile: raw column -> cleaned name. Unlisted numeric columns
# keep their names; the historical populations and the majority label are dropped.
PROFILE_RENAMES = {
    "states_uts": "state",
    "population_2024": "population",
    "male_literacy_rate": "Male literacy rate %",
    "female_literacy_rate": "Female literacy rate %",
    "average_literacy_rate": "Average literacy rate %",
    "sex_ratio": "Female to Male ratio",
    "area_sq_km": "area",
}
PROFILE_DROPS = ["population_1901", "population_1951", "population_2011", "population_2023",
                 "majority"]
PROFILE_COLUMNS = ["population", "Male literacy rate %", "Female literacy rate %",
                   "Average literacy rate %", "area", "gdp", "per_capita_income",
                   "Female to Male ratio", "hindu", "muslim", "christian", "sikhs",
                   "buddhist", "others"]

# Health facilities: raw column -> cleaned name, in table order.
FACILITY_RENAMES = {
    "state_ut": "state",
    "num_primary_health_centers_hmis": "primary_health_centers",
    "num_community_health_centers_hmis": "community_health_centers",
    "num_sub_district_hospitals_hmis": "sub_district_hospitals",
    "num_district_hospitals_hmis": "district_hospitals",
    "total_public_health_facilities_hmis": "public_health_facilities",
    "num_public_beds_hmis": "public_beds",
    "num_rural_hospitals_nhp18": "rural_hospitals",
    "num_rural_beds_nhp18": "rural_beds",
    "num_urban_hospitals_nhp18": "urban_hospitals",
    "num_urban_beds_nhp18": "urban_beds",
}
FACILITY_NUMERIC = ["community_health_centers", "sub_district_hospitals", "district_hospitals",
                    "public_health_facilities", "public_beds", "rural_hospitals", "rural_beds",
                    "urban_hospitals", "urban_beds"]

# The usual lab types, in the order of their columns.
LAB_TYPES = ["Collection Site", "Government Laboratory", "Private Laboratory"]

# Measures dropped from the training table: the raw daily count (the label's
# source), recoveries, deaths and rates that leak the outcome.
LEAKY_COLUMNS = ["cum_positivity_rate", "daily_positive_cases", "cum_recovered",
                 "daily_cases_per_million", "daily_recovered", "cum_deceased",
                 "daily_deceased", "daily_positivity_rate"]

KNN_NEIGHBOURS = 5


def clean_region_profile(raw: DataFrame, position: str = "_pos") -> DataFrame:
    """One row per state: renamed, keys normalised, gaps imputed, density added.

    Gaps are imputed by nearest neighbours over all numeric columns. When two raw
    spellings clean to the same key, the row already spelt that way is kept
    (otherwise the first in input order), so joins never multiply panel rows.
    """
    df = raw.withColumnsRenamed(PROFILE_RENAMES).drop(*PROFILE_DROPS)
    df = df.withColumn("_canonical", F.col("state") == normalize_key("state"))
    df = df.withColumn("state", normalize_key("state"))
    df = df.select("state", position, "_canonical",
                   *[F.col(f"`{c}`").cast("double").alias(c) for c in PROFILE_COLUMNS])
    df = knn_impute(df, position, PROFILE_COLUMNS, k=KNN_NEIGHBOURS)
    df = df.withColumn("density", ratio("population", "area"))
    w = Window.partitionBy("state").orderBy(F.col("_canonical").desc(), F.col(position))
    df = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return df.select("state", *[F.col(f"`{c}`") for c in PROFILE_COLUMNS], "density")


def clean_health_facilities(raw: DataFrame, position: str = "_pos") -> DataFrame:
    """Hospital counts per state, the national total row included.

    The serial number is dropped and columns renamed; '&' in keys becomes 'and';
    the nine numeric counts are imputed by nearest neighbours; the primary-centre
    count, text because of comma grouping, is parsed afterwards.
    """
    df = raw.drop("sno").withColumnsRenamed(FACILITY_RENAMES)
    df = df.withColumn("state", normalize_key("state"))
    df = df.withColumn("primary_health_centers", sentinel_to_null("primary_health_centers"))
    df = df.select("state", position, "primary_health_centers",
                   *[F.col(c).cast("double").alias(c) for c in FACILITY_NUMERIC])
    df = knn_impute(df, position, FACILITY_NUMERIC, k=KNN_NEIGHBOURS)
    primary = F.replace(F.col("primary_health_centers"), F.lit(","), F.lit("")).cast("double")
    return df.select("state", primary.alias("primary_health_centers"), *FACILITY_NUMERIC)


def clean_labs(raw: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Lab counts per state and type, keys normalised before the pivot.

    Without `types`, every type in the data gets a column.
    """
    labs = raw.select(normalize_key("state").alias("state"), "type")
    return count_pivot(labs, "state", "type", types)


def _stage(spark: SparkSession, name: str, data_dir: str, build, refresh: bool = False,
           *params: str) -> DataFrame:
    path = stage_path(spark, name, table_path(data_dir, name), *params)
    return cached_stage(spark, path, build, refresh=refresh)


def region_profile_job(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    return _stage(spark, "clean_region_profile", data_dir,
                  lambda: clean_region_profile(read_with_position(spark, data_dir,
                                                                  "region_profile")),
                  refresh)


def clean_health_facilities_job(spark: SparkSession, data_dir: str, refresh: bool = False
                                ) -> DataFrame:
    """Cleaned facilities dimension, written as a stage table."""
    return _stage(spark, "clean_health_facilities", data_dir,
                  lambda: clean_health_facilities(read_with_position(spark, data_dir,
                                                                     "health_facilities")),
                  refresh)


def labs_job(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    from panelkit.sources.tables import read_table
    return _stage(spark, "clean_labs", data_dir,
                  lambda: clean_labs(read_table(spark, data_dir, "testing_labs",
                                                ["state", "type"])),
                  refresh)


# Lab counts per state and type, straight from the lab list.
CLEAN_LABS_SQL = """
SELECT replace(state, '&', 'and') AS state,
       count(*) FILTER (WHERE type = 'Collection Site') AS "Collection Site",
       count(*) FILTER (WHERE type = 'Government Laboratory') AS "Government Laboratory",
       count(*) FILTER (WHERE type = 'Private Laboratory') AS "Private Laboratory"
FROM testing_labs
WHERE state IS NOT NULL AND type IS NOT NULL
GROUP BY 1
"""


def merged_panel(panel: DataFrame, profile: DataFrame, facilities: DataFrame,
                 labs: DataFrame) -> DataFrame:
    """Panel rows with their state's three dimensions (inner joins on state)."""
    return join_dimensions(panel, [profile, facilities, labs], "state")


def repaired_panel(merged: DataFrame) -> DataFrame:
    """The merged panel with negative daily counts repaired and the cumulative count rebuilt from them."""
    df = series.repair_negatives(merged, "district", "dates", "daily_positive_cases")
    return series.running_total(df, "district", "dates", "daily_positive_cases", out="cum_positive_cases")


def training_table(merged: DataFrame, label_source: str = "cum_positive_cases",
                   exclude_states: Sequence[str] = (), leaky: Sequence[str] = LEAKY_COLUMNS
                   ) -> DataFrame:
    """Repaired, labelled rows for model training.

    Per district in date order: negative daily counts are replaced by the mean of
    up to two original values either side; the cumulative count is rebuilt from
    the repaired daily values; leaky measures are dropped; `target` is the next
    row's cumulative count and unlabelled last rows are dropped. All four window
    steps share one exchange and sort.
    """
    df = series.lead_target(repaired_panel(merged), "district", "dates", label_source, out="target")
    df = df.drop(*leaky)
    if exclude_states:
        df = df.where(~F.coalesce(F.col("state").isin(list(exclude_states)), F.lit(False)))
    return df


def merged_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_panel(clean_daily_metrics_job(spark, data_dir),
                        region_profile_job(spark, data_dir),
                        clean_health_facilities_job(spark, data_dir),
                        labs_job(spark, data_dir))


def training_table_job(spark: SparkSession, data_dir: str, refresh: bool = False,
                       exclude_states: Sequence[str] = ()) -> DataFrame:
    """The training table, written once as a stage table."""
    path = stage_path(spark, "training_table", table_path(data_dir, "daily_metrics"),
                      *sorted(exclude_states))
    return cached_stage(spark, path,
                        lambda: training_table(merged_panel_job(spark, data_dir),
                                               exclude_states=exclude_states),
                        refresh=refresh)


def join_losses(panel: DataFrame, dims: dict[str, DataFrame], key: str = "state") -> DataFrame:
    """Panel keys that an inner join with the dimensions would lose.

    One row per distinct panel key missing from at least one dimension, with a
    membership flag per dimension and the key's panel row count.
    """
    counts = panel.groupBy(key).agg(F.count(F.lit(1)).alias("panel_rows"))
    flags = []
    for name, dim in dims.items():
        keys = checked_broadcast(dim.select(key).distinct().withColumn(name, F.lit(True)))
        counts = counts.join(keys, key, "left")
        flags.append(name)
    counts = counts.fillna(False, subset=flags)
    lost = ~F.col(flags[0])
    for f in flags[1:]:
        lost = lost | ~F.col(f)
    return counts.where(lost).select(key, *flags, "panel_rows")


def join_losses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel states lost by the dimension joins, and which dimension lacks each."""
    return join_losses(clean_daily_metrics_job(spark, data_dir), {
        "in_profile": region_profile_job(spark, data_dir),
        "in_facilities": clean_health_facilities_job(spark, data_dir),
        "in_labs": labs_job(spark, data_dir),
    })


def _knn_sql(table: str, select_base: str, numeric: Sequence[str], output: str, p: int) -> str:
    """DuckDB text for nearest-neighbour imputation, used by the oracles below."""
    col_list = ", ".join(numeric)
    names = ", ".join(f"('{c}')" for c in numeric)
    fills = ",\n       ".join(
        f"coalesce(b.{c}, (SELECT v FROM filled f WHERE f.pos = b.pos AND f.col = '{c}')) AS f_{c}"
        for c in numeric)
    return f"""
WITH base AS ({select_base}),
long AS (UNPIVOT (SELECT pos, {col_list} FROM base) ON {col_list} INTO NAME col VALUE v),
cells AS (SELECT b.pos, c.col FROM base b, (VALUES {names}) c(col)),
missing AS (SELECT * FROM cells c
            WHERE NOT EXISTS (SELECT 1 FROM long l WHERE l.pos = c.pos AND l.col = c.col)),
pairs AS (SELECT r.pos AS r_pos, d.pos AS d_pos,
                 sqrt({p}.0 / count(*) * sum((r.v - d.v) * (r.v - d.v))) AS dist
          FROM long r JOIN long d ON r.col = d.col AND r.pos <> d.pos
          WHERE r.pos IN (SELECT pos FROM missing) GROUP BY 1, 2),
cand AS (SELECT m.pos, m.col, p.d_pos, p.dist, l.v
         FROM missing m JOIN pairs p ON p.r_pos = m.pos
         JOIN long l ON l.pos = p.d_pos AND l.col = m.col),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pos, col ORDER BY dist, d_pos) AS rk
           FROM cand),
knn AS (SELECT pos, col, avg(v) AS v FROM ranked WHERE rk <= 5 GROUP BY 1, 2),
means AS (SELECT col, avg(v) AS m FROM long GROUP BY col),
filled AS (SELECT m.pos, m.col, coalesce(k.v, mm.m) AS v
           FROM missing m LEFT JOIN knn k USING (pos, col) LEFT JOIN means mm USING (col)),
imputed AS (SELECT b.*, {fills} FROM base b)
{output}
"""


CLEAN_HEALTH_FACILITIES_SQL = _knn_sql(
    "health_facilities",
    """SELECT row_number() OVER () AS pos, replace(state_ut, '&', 'and') AS state,
              CASE WHEN num_primary_health_centers_hmis IN ('-', '') THEN NULL
                   ELSE num_primary_health_centers_hmis END AS primary_raw,
              CAST(num_community_health_centers_hmis AS DOUBLE) AS community_health_centers,
              CAST(num_sub_district_hospitals_hmis AS DOUBLE) AS sub_district_hospitals,
              CAST(num_district_hospitals_hmis AS DOUBLE) AS district_hospitals,
              CAST(total_public_health_facilities_hmis AS DOUBLE) AS public_health_facilities,
              CAST(num_public_beds_hmis AS DOUBLE) AS public_beds,
              CAST(num_rural_hospitals_nhp18 AS DOUBLE) AS rural_hospitals,
              CAST(num_rural_beds_nhp18 AS DOUBLE) AS rural_beds,
              CAST(num_urban_hospitals_nhp18 AS DOUBLE) AS urban_hospitals,
              CAST(num_urban_beds_nhp18 AS DOUBLE) AS urban_beds
       FROM health_facilities""",
    FACILITY_NUMERIC,
    """SELECT state, CAST(replace(primary_raw, ',', '') AS DOUBLE) AS primary_health_centers,
       """ + ", ".join(f"f_{c} AS {c}" for c in FACILITY_NUMERIC) + """
FROM imputed""",
    len(FACILITY_NUMERIC))

_JOIN_LOSSES_BODY = """
, profile AS (SELECT DISTINCT replace(states_uts, '&', 'and') AS state FROM region_profile),
facilities AS (SELECT DISTINCT replace(state_ut, '&', 'and') AS state FROM health_facilities),
labs AS (SELECT DISTINCT replace(state, '&', 'and') AS state FROM testing_labs
         WHERE state IS NOT NULL AND type IS NOT NULL),
counts AS (SELECT state, count(*) AS panel_rows FROM clean GROUP BY state)
SELECT c.state,
       c.state IN (SELECT state FROM profile) AS in_profile,
       c.state IN (SELECT state FROM facilities) AS in_facilities,
       c.state IN (SELECT state FROM labs) AS in_labs,
       c.panel_rows
FROM counts c
WHERE NOT (c.state IN (SELECT state FROM profile) AND c.state IN (SELECT state FROM facilities)
           AND c.state IN (SELECT state FROM labs))
"""


def _join_losses_sql() -> str:
    from panelkit.plans.panel import CLEAN_DAILY_METRICS_SQL
    return "WITH clean AS (" + CLEAN_DAILY_METRICS_SQL + ")" + _JOIN_LOSSES_BODY


JOIN_LOSSES_SQL = _join_losses_sql()


# Raw profile column behind each cleaned one, for the statements below.
_PROFILE_SOURCES = {
    "population": "population_2024", "Male literacy rate %": "male_literacy_rate",
    "Female literacy rate %": "female_literacy_rate",
    "Average literacy rate %": "average_literacy_rate", "area": "area_sq_km", "gdp": "gdp",
    "per_capita_income": "per_capita_income", "Female to Male ratio": "sex_ratio",
    "hindu": "hindu", "muslim": "muslim", "christian": "christian", "sikhs": "sikhs",
    "buddhist": "buddhist", "others": "others",
}


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _region_profile_sql() -> str:
    safe = [f"m{i}" for i in range(len(PROFILE_COLUMNS))]
    base = ("SELECT row_number() OVER () AS pos, replace(states_uts, '&', 'and') AS state,\n"
            "       states_uts = replace(states_uts, '&', 'and') AS canonical,\n       "
            + ",\n       ".join(f"CAST({_PROFILE_SOURCES[c]} AS DOUBLE) AS {s}"
                                for c, s in zip(PROFILE_COLUMNS, safe))
            + "\nFROM region_profile")
    pop, area = safe[PROFILE_COLUMNS.index("population")], safe[PROFILE_COLUMNS.index("area")]
    output = ("SELECT state, "
              + ", ".join(f"f_{s} AS {_quoted(c)}" for c, s in zip(PROFILE_COLUMNS, safe))
              + f", f_{pop} / NULLIF(f_{area}, 0) AS density\nFROM imputed\n"
              "QUALIFY row_number() OVER (PARTITION BY state ORDER BY canonical DESC NULLS LAST,"
              " pos) = 1")
    return _knn_sql("region_profile", base, safe, output, len(PROFILE_COLUMNS))


# The socio-economic profile: renamed, keys normalised, gaps filled from the 5
# nearest rows, density added, one row per state (the canonical spelling wins).
CLEAN_REGION_PROFILE_SQL = _region_profile_sql()


def _merged_panel_sql() -> str:
    from panelkit.plans.panel import CLEAN_DAILY_METRICS_SQL
    return ("WITH clean AS (" + CLEAN_DAILY_METRICS_SQL + "),\nprofile AS ("
            + CLEAN_REGION_PROFILE_SQL + "),\nfacilities AS (" + CLEAN_HEALTH_FACILITIES_SQL
            + "),\nlabs AS (" + CLEAN_LABS_SQL + ")\n")


# The cleaned panel joined with the three state dimensions (inner joins on state).
MERGED_PANEL_SQL = _merged_panel_sql() + """
SELECT * FROM clean JOIN profile USING (state) JOIN facilities USING (state) JOIN labs USING (state)
"""


def _training_table_sql() -> str:
    from panelkit.plans.panel import METRICS
    merged = (["state", "district", "dates", *METRICS, *PROFILE_COLUMNS, "density",
               "primary_health_centers", *FACILITY_NUMERIC, *LAB_TYPES])
    series = "PARTITION BY district ORDER BY dates"
    repaired = {
        "daily_positive_cases":
            "CASE WHEN daily_positive_cases < 0 THEN (sum(daily_positive_cases) OVER near"
            " - daily_positive_cases) / NULLIF(count(daily_positive_cases) OVER near - 1, 0)"
            " ELSE daily_positive_cases END",
    }
    rebuilt = {
        "cum_positive_cases":
            f"CASE WHEN daily_positive_cases IS NULL THEN NULL ELSE sum(daily_positive_cases)"
            f" OVER ({series} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END",
    }

    def listing(exprs: dict) -> str:
        return ",\n       ".join(f"{exprs[c]} AS {_quoted(c)}" if c in exprs else _quoted(c)
                                 for c in merged)
    kept = ", ".join(_quoted(c) for c in merged if c not in LEAKY_COLUMNS)
    return _merged_panel_sql() + f""", merged AS (
    SELECT * FROM clean JOIN profile USING (state) JOIN facilities USING (state)
    JOIN labs USING (state)
), repaired AS (
    SELECT {listing(repaired)}
    FROM merged
    WINDOW near AS ({series} ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
), rebuilt AS (
    SELECT {listing(rebuilt)} FROM repaired
), labelled AS (
    SELECT *, lead(cum_positive_cases) OVER ({series}) AS target FROM rebuilt
)
SELECT {kept}, target FROM labelled WHERE target IS NOT NULL
"""


# The training table: negative daily counts repaired from up to two rows either
# side, the cumulative count rebuilt, next-day label, leaky measures dropped.
TRAINING_TABLE_SQL = _training_table_sql()
