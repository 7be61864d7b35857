"""Row and group splits for validation: holdouts and k-fold assignments.

Nothing here ranks the whole table in one task. Global row positions come from
per-group counts turned into offsets; seeded random orders come from hashing the
seed with the row key, so the same rows are chosen however the data is laid out.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.relational import checked_broadcast

# Seeded hashes are folded to 63 bits so that range arithmetic never overflows.
_MASK63 = (1 << 63) - 1
_HIST_BUCKETS_LOG2 = 12
#: Key ranges into which an ordered table of keys is cut.
KEY_RANGES = 200


def seeded_order(cols: Sequence[str], seed: int) -> F.Column:
    """Non-negative 63-bit hash of the seed and the columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit(_MASK63))


def kth_smallest(df: DataFrame, col: str, k: int) -> int:
    """The k-th smallest value (1-based) of a non-negative long column.

    Each pass counts rows in 4096 equal ranges of the current interval with one
    grouped aggregate and narrows to the range holding the k-th value; 63-bit
    values need at most six passes. No rows are sorted or collected.
    """
    lo, hi = 0, 1 << 63  # half-open [lo, hi)
    before = 0
    while hi - lo > 1:
        width_bits = max(0, (hi - lo - 1).bit_length() - _HIST_BUCKETS_LOG2)
        v = F.col(col)
        counts = (df.where((v >= F.lit(lo)) & (v <= F.lit(hi - 1)))
                    .groupBy(F.shiftright(v - F.lit(lo), width_bits).alias("b"))
                    .count().collect())
        running = before
        for row in sorted(counts, key=lambda r: r["b"]):
            if running + row["count"] >= k:
                before = running
                lo, hi = lo + (row["b"] << width_bits), min(hi, lo + ((row["b"] + 1) << width_bits))
                break
            running += row["count"]
        else:
            raise ValueError("k exceeds the row count")
        if width_bits == 0:
            break
    return lo


def random_holdout(df: DataFrame, id_cols: Sequence[str], test_size: float = 0.2,
                   seed: int = 42, out: str = "split") -> DataFrame:
    """Label rows 'test' or 'train'; the test side has ceil(test_size * n) rows.

    The test rows are those with the smallest seeded hashes of their key.
    """
    keyed = df.withColumn("_h", seeded_order(id_cols, seed))
    n = keyed.count()
    k = -(-int(round(test_size * n * 1e9)) // int(1e9)) if n else 0
    if k == 0:
        return keyed.withColumn(out, F.lit("train")).drop("_h")
    t = kth_smallest(keyed, "_h", k)
    return keyed.withColumn(out, F.when(F.col("_h") <= F.lit(t), "test").otherwise("train")) \
                .drop("_h")


def group_holdout(df: DataFrame, group: str, train_size: float = 0.8, seed: int = 42,
                  out: str = "split") -> DataFrame:
    """Shuffle the groups by a seeded hash; the first floor(train_size * G) train."""
    groups = df.select(group).where(F.col(group).isNotNull()).distinct() \
               .withColumn("_h", seeded_order([group], seed))
    g = groups.count()
    k = int(train_size * g + 1e-9)
    if k == 0:
        return df.withColumn(out, F.lit("test"))
    t = kth_smallest(groups, "_h", k)
    train = groups.where(F.col("_h") <= F.lit(t)).select(group, F.lit("train").alias(out))
    return df.join(checked_broadcast(train), group, "left") \
             .withColumn(out, F.coalesce(F.col(out), F.lit("test")))


def key_ranges(df: DataFrame, key: str, out: str = "_range", ranges: int = KEY_RANGES) -> DataFrame:
    """Adds the number of the key range each row falls into; ranges follow the key order.

    The limits between ranges are a seeded sample of at most `ranges` keys, so
    the ranges hold similar numbers of keys and no window over keys needs a
    single task.
    """
    limits = [r[0] for r in df.select(key).where(F.col(key).isNotNull()).distinct()
              .orderBy(seeded_order([key], 0), key).limit(ranges).collect()]
    if not limits:
        return df.withColumn(out, F.lit(0))
    kind = df.schema[key].dataType
    # The key's place among the limits. A filter with a lambda fails in some joins on the range.
    among = F.sort_array(F.array_append(F.array(*[F.lit(v).cast(kind) for v in limits]), F.col(key)))
    return df.withColumn(out, F.coalesce(F.array_position(among, F.col(key)).cast("int"), F.lit(0)))


def totals_before(df: DataFrame, key: str, value: str, out: str, within: Sequence[str] = ()
                  ) -> DataFrame:
    """Adds the sum of `value` over the rows with a smaller key, per group of `within`.

    Keys are unique in their group. Totals run inside key ranges; the window
    over ranges sees one row for each.
    """
    blocks = [*within, "_range"]
    before = (Window.unboundedPreceding, -1)
    ranged = key_ranges(df, key)
    over_ranges = Window.partitionBy(*within).orderBy("_range").rowsBetween(*before)
    starts = ranged.groupBy(*blocks).agg(F.sum(value).alias("_total")) \
                   .select(*blocks, F.sum("_total").over(over_ranges).alias("_start"))
    inside = Window.partitionBy(*blocks).orderBy(key).rowsBetween(*before)
    zero = F.lit(0)
    return (ranged.withColumn("_inside", F.sum(value).over(inside)).join(starts, blocks)
                  .withColumn(out, F.coalesce("_start", zero) + F.coalesce("_inside", zero))
                  .drop("_range", "_start", "_inside"))


def row_positions(df: DataFrame, group: str, order: Sequence[str], out: str = "_pos"
                  ) -> DataFrame:
    """0-based position of each row in (group, *order) order, computed distributedly.

    Rows are numbered within their group by a window partitioned on the group;
    each group's offset is the running total of the smaller groups' sizes,
    computed on the per-group count table and joined back.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    offsets = totals_before(sizes, group, "_size", "_offset").select(group, "_offset")
    w = Window.partitionBy(group).orderBy(*order)
    numbered = df.withColumn("_within", F.row_number().over(w) - 1)
    return (numbered.join(checked_broadcast(offsets), group)
                    .withColumn(out, F.col("_offset") + F.col("_within"))
                    .drop("_offset", "_within"))


def contiguous_fold(pos: F.Column, n: int, k: int) -> F.Column:
    """Fold (from 1) of 0-based position `pos` when n rows form k contiguous blocks,
    the first n mod k blocks one row longer."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    small = F.lit(r + 1) + F.floor((pos - F.lit(big)) / F.lit(max(q, 1)))
    return F.when(pos < F.lit(big), F.floor(pos / F.lit(q + 1)) + 1).otherwise(small).cast("int")


def kfold_assign(df: DataFrame, group: str, order: Sequence[str], k: int = 5,
                 out: str = "fold") -> DataFrame:
    """Contiguous, unshuffled folds over the (group, *order) row order."""
    positioned = row_positions(df, group, order)
    n = df.count()
    return positioned.withColumn(out, contiguous_fold(F.col("_pos"), n, k)).drop("_pos")


def fold_turns(groups: dict[int, int], k: int) -> list[tuple[int, list[int], list[int]]]:
    """(size, first folds, repeated folds): where groups of each size go, in name order.

    `groups` maps a size to its number of groups. The largest groups go first,
    each into the lightest fold (ties: the lowest number). As soon as the loads
    differ by less than the size, equal groups fill the folds in a fixed turn.
    """
    loads = [(0, f) for f in range(1, k + 1)]
    out = []
    for size in sorted(groups, reverse=True):
        left, first = groups[size], []
        while left and max(loads) > (loads[0][0] + size, loads[0][1]):
            load, f = heapq.heappop(loads)
            first.append(f)
            heapq.heappush(loads, (load + size, f))
            left -= 1
        turn = sorted(loads)
        rounds, rest = divmod(left, k)
        loads = [(load + size * (rounds + (i < rest)), f) for i, (load, f) in enumerate(turn)]
        heapq.heapify(loads)
        out.append((size, first, [f for _, f in turn]))
    return out


def group_kfold_assign(spark: SparkSession, df: DataFrame, group: str, k: int = 5,
                       out: str = "fold") -> DataFrame:
    """Whole groups into k folds, balancing row counts greedily.

    Only the number of groups of each size reaches the Spark driver. A group's
    fold follows from its rank by name among the groups of its size.
    """
    sizes = df.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_size")) \
              .withColumn("_one", F.lit(1))
    groups = {r["_size"]: r["count"] for r in sizes.groupBy("_size").count().collect()}
    turns = spark.createDataFrame(fold_turns(groups, k),
                                  "_size long, _first array<int>, _turn array<int>")
    rank, n_first = F.col("_rank"), F.size("_first")
    fold = F.when(rank < n_first, F.get("_first", rank.cast("int"))) \
            .otherwise(F.get("_turn", ((rank - n_first) % k).cast("int")))
    table = totals_before(sizes, group, "_one", "_rank", within=["_size"]) \
        .join(turns, "_size").select(group, fold.alias(out))
    return df.join(checked_broadcast(table), group, "left")
