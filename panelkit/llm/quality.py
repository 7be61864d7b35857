"""Quality rules for texts: fixed ones, and outliers among texts of one language and source.

Each text becomes a short vector of transformed statistics. For every language and source, a
minimum-covariance-determinant estimate describes the bulk of the vectors: from several starts,
the mean and covariance of the closest three quarters are taken again and again, and the start
that ends with the smallest determinant counts. A text is rejected when its Mahalanobis distance
from the bulk is too large. Everything is DataFrame operations; the estimates are small tables.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.scratch import Scratch

GAP = "[\\x20\\x09-\\x0D]+"
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 10, 20, 5
#: The share of a group that describes its bulk, and what makes its covariance that of all, for
#: normal vectors of five numbers.
BULK, BULK_SCALE = 0.75, 1.41
#: The squared distance that one in 1,000 normal vectors of five numbers exceeds.
MOST_DISTANCE = 20.5
#: Texts that a language and source need for an estimate of their own, and refinements of it.
LEAST_TEXTS, REFINEMENTS = 100, 4
#: Transformed statistics, each with the least standard deviation it is taken to have. The added
#: constants keep the ratios of short texts near the usual ones.
FEATURES = {
    "word_length": (lambda: F.log((F.col("word_chars") + 150) / (F.col("n_words") + 30)), 0.10),
    "punctuation": (lambda: F.sqrt((F.col("n_punctuation") + 3) / (F.col("n_words") + 30)), 0.10),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / (F.col("n_words") + 30)), 0.12),
    "repeated_words": (lambda: F.col("n_repeat_words") / (F.col("n_words") + 30), 0.06),
    "repeated_lines": (lambda: F.col("n_dup_lines") / (F.col("n_lines") + 10), 0.10),
}
PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines and n_punctuation.

    The text column is dropped. A null text has no words. n_repeat_words counts the words in
    windows of five words that occur more than once in the text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    out = docs.withColumns({
        "_words": F.array_remove(F.split(text, GAP), ""), "_lines": lines,
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_punctuation": F.regexp_count(text, F.lit("[!-/:-@\\[-`{-~]")).cast("long")}).drop(text_column)
    n_words, n_lines = F.size("_words").cast("long"), F.size("_lines").cast("long")
    windows = F.when(n_words > WINDOW, F.transform(F.sequence(F.lit(1), n_words.cast("int") - WINDOW + 1),
                                                   lambda k: F.xxhash64(F.slice("_words", k, WINDOW))))
    out = out.withColumns({
        "n_words": n_words, "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_lines": n_lines, "n_dup_lines": n_lines - F.size(F.array_distinct("_lines")), "_windows": windows,
    }).drop("_words", "_lines")
    # Equal windows become neighbours by sorting; texts without any skip this.
    found = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("k")))))
    out = out.withColumn("_sorted", found).drop("_windows")
    nothing = F.array(F.lit(None).cast("struct<h:bigint,k:int>"))
    n = F.size("_sorted")
    neighbours = F.arrays_zip(F.col("_sorted").alias("at"),
                              F.concat(nothing, F.slice("_sorted", 1, n - 1)).alias("before"),
                              F.concat(F.slice("_sorted", 2, n - 1), nothing).alias("after"))
    same = F.filter(neighbours, lambda x: F.coalesce(x["at"]["h"] == x["before"]["h"], F.lit(False))
                    | F.coalesce(x["at"]["h"] == x["after"]["h"], F.lit(False)))
    out = out.withColumn("_at", F.when(F.col("_sorted").isNotNull(), F.sort_array(
        F.transform(same, lambda x: x["at"]["k"])))).drop("_sorted")
    covered = F.zip_with("_at", F.slice("_at", 2, F.size("_at")),
                         lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)
    return out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_at")


def _distance(means: list[Column], lower: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, by solving with the covariance's lower triangular factor."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = reduce(lambda s, j: s - lower[j, i] * solved[j], range(i), F.col(name) - means[i])
        solved.append(rest / lower[i, i])
    return reduce(lambda a, b: a + b, [x * x for x in solved])


def _factor(table: DataFrame) -> DataFrame:
    """Replace covariances c_i_j by the triangular factor l_i_j, and add the log-determinant.

    Variances get the squares of the least deviations on top, so constant features do no harm.
    """
    floors = [floor for _, floor in FEATURES.values()]
    for j in range(len(FEATURES)):
        inner = [F.col(f"l_{k}_{j}") for k in range(j)]
        table = table.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(
            reduce(lambda s, x: s - x * x, inner, F.col(f"c_{j}_{j}") + floors[j] ** 2), F.lit(floors[j] ** 2 / 2))))
        for i in range(j + 1, len(FEATURES)):
            rest = reduce(lambda s, k: s - F.col(f"l_{k}_{i}") * F.col(f"l_{k}_{j}"), range(j), F.col(f"c_{j}_{i}"))
            table = table.withColumn(f"l_{j}_{i}", rest / F.col(f"l_{j}_{j}"))
    size = reduce(lambda a, b: a + b, [F.log(F.col(f"l_{j}_{j}")) for j in range(len(FEATURES))])
    return table.withColumn("log_determinant", 2 * size).drop(*(f"c_{i}_{j}" for i, j in PAIRS))


def _moments(rows: DataFrame, keys: list[str], scale: float = 1.0) -> DataFrame:
    names = list(FEATURES)
    return rows.groupBy(*keys).agg(
        *(F.avg(name).alias(f"m_{k}") for k, name in enumerate(names)),
        *((scale * F.covar_pop(names[i], names[j])).alias(f"c_{i}_{j}") for i, j in PAIRS))


def _distances(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Vectors with their squared distance to each estimate of their group."""
    distance = _distance([F.col(f"m_{k}") for k in range(len(FEATURES))],
                         {(i, j): F.col(f"l_{i}_{j}") for i, j in PAIRS})
    columns = [c for c in vectors.columns if c != "bulk"]
    return vectors.join(estimates, "bulk").select("bulk", "start", *columns, distance.alias("distance"))


def bulk_estimates(vectors: DataFrame, refinements: int = REFINEMENTS) -> DataFrame:
    """Mean and triangular covariance factor of the bulk of each group, one row per group.

    `vectors` has the group in column `bulk` and one column per feature. The distance up to which
    vectors belong to the bulk is read from counts in narrow bins, so no group is sorted.
    """
    scratch = Scratch(vectors.sparkSession, "bulk")
    names = list(FEATURES)
    middle = vectors.groupBy("bulk").agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m_{k}")
                                           for k, x in enumerate(names)))
    spread = vectors.join(middle, "bulk").groupBy("bulk").agg(
        *(F.first(f"m_{k}").alias(f"m_{k}") for k in range(len(names))),
        *((F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{k}")), 0.5, 1000) * 1.4826).alias(f"s_{k}")
          for k, x in enumerate(names)))
    by_median = spread.select("bulk", F.lit("median").alias("start"), *(f"m_{k}" for k in range(len(names))),
                              *((F.col(f"s_{i}") ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in PAIRS))
    by_mean = _moments(vectors.withColumn("start", F.lit("mean")), ["bulk", "start"])
    current = scratch.save(_factor(by_median.unionByName(by_mean)), "step-0")
    for step in range(1, refinements + 1):
        measured = _distances(vectors, current).withColumn(
            "bin", F.floor(16 * F.log2(F.col("distance") + 1e-3)))
        counts = measured.groupBy("bulk", "start", "bin").agg(F.count("*").alias("n"))
        group = Window.partitionBy("bulk", "start")
        reached = counts.select("bulk", "start", "bin", "n", F.sum("n").over(group).alias("all"),
                                F.sum("n").over(group.orderBy("bin")).alias("up_to"))
        limits = reached.filter(F.col("up_to") >= BULK * F.col("all")).groupBy("bulk", "start") \
            .agg(F.min("bin").alias("last_bin"))
        closest = measured.join(limits, ["bulk", "start"]).filter("bin <= last_bin")
        current = scratch.save(_factor(_moments(closest, ["bulk", "start"], BULK_SCALE)), f"step-{step}")
        scratch.drop(f"step-{step - 1}")
    best = current.groupBy("bulk").agg(F.min(F.struct("log_determinant", "start")).alias("best"))
    return current.join(best, "bulk").filter(F.col("start") == F.col("best.start")).drop("best")


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", source_column: str = "source",
                  most_distance: float = MOST_DISTANCE, least_texts: int = LEAST_TEXTS,
                  scratch: Scratch | None = None) -> DataFrame:
    """One row per text: the id, its statistics, base_failed, kept and distance.

    base_failed: fewer than ten words, or over a fifth of them in repeated windows. Other texts
    are kept unless their squared distance exceeds `most_distance`. Sources with too few texts in
    a language are described together; if these are too few as well, distance is null and only
    the fixed rules count. Null languages and sources are groups like any other. The result rests
    on tables of `scratch`.
    """
    scratch = scratch or Scratch(docs.sparkSession, "quality")
    source = docs.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"),
                         F.col(source_column).alias("origin"), F.col(text_column).alias("text"))
    measured = text_statistics(source).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    measured = scratch.save(measured.withColumns({name: make() for name, (make, _) in FEATURES.items()}), "measured")
    sizes = measured.filter("not base_failed").groupBy("language", "origin").agg(F.count("*").alias("n"))
    own = F.col("n") >= least_texts
    groups = sizes.select("language", "origin", F.to_json(F.struct(
        "language", F.when(own, F.col("origin")).alias("origin"), own.alias("own"))).alias("bulk"), "n")
    sums = groups.groupBy("bulk").agg(F.sum("n").alias("all")).filter(F.col("all") >= least_texts)
    groups = groups.join(sums, "bulk").select(F.col("language").alias("l"), F.col("origin").alias("o"), "bulk")
    grouped = measured.join(scratch.save(groups, "groups"), F.col("language").eqNullSafe(F.col("l"))
                            & F.col("origin").eqNullSafe(F.col("o")), "left").drop("l", "o")
    vectors = grouped.filter("bulk is not null and not base_failed").select("bulk", *FEATURES)
    estimates = scratch.save(bulk_estimates(vectors), "estimates")
    distance = _distance([F.col(f"m_{k}") for k in range(len(FEATURES))],
                         {(i, j): F.col(f"l_{i}_{j}") for i, j in PAIRS})
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= most_distance, F.lit(True))
    return grouped.join(estimates, "bulk", "left").withColumn("distance", distance).select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", kept.alias("kept"), "distance")


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
