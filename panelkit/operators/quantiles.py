"""Exact quantiles by distributed selection.

Spark's exact `percentile` keeps every distinct value of a column in one
aggregation buffer per group, which does not survive very large inputs. Here
each target order statistic is found by narrowing: one pass sorts the values of
every open range into equal-width buckets, column by column in NumPy, and Spark
adds up each bucket's count, smallest and largest value; the Spark driver keeps
the bucket that holds the wanted rank and narrows the range to that bucket's
values. A range whose smallest and largest values are equal has found its value.
Each pass shrinks a range by about the bucket count, so a few passes suffice;
only bucket counts ever leave the executors.

Quantiles interpolate linearly between the order statistics at floor and ceil of
p * (n - 1) over non-null, non-NaN values, as the usual definition does (for 1,
2, 4, 9: median 3, quartiles 1.75 and 5.25).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
#: Passes with buckets of equal width. Values spread over many magnitudes need more; then buckets
#: hold equal numbers of floating-point values, which ends within a few passes for any values.
EVEN_PASSES = 6

Range = tuple[int, float, float]


def _in_order(x: np.ndarray) -> np.ndarray:
    """The place of each value among all floating-point numbers."""
    bits = (x + 0.0).view(np.int64)
    return np.where(bits < 0, np.int64(-2**63) - bits, bits).astype(float)


def _buckets(x: np.ndarray, lo: float, hi: float, even: bool) -> np.ndarray:
    """Ascending buckets of sorted values from lo to hi; both ends have their own, so every pass narrows the range."""
    at, ends = (x, np.array([lo, hi])) if even else (_in_order(x), _in_order(np.array([lo, hi])))
    with np.errstate(invalid="ignore", over="ignore"):
        share = np.nan_to_num((at / 2 - ends[0] / 2) / (ends[1] / 2 - ends[0] / 2))
    inner = 1 + np.clip(share * BUCKETS, 0, BUCKETS - 1).astype(np.int32)
    return np.where(x == lo, 0, np.where(x == hi, BUCKETS + 1, inner)).astype(np.int32)


def _counted(df: DataFrame, cols: Sequence[Column], group: Column, ranges: Sequence[Range], even: bool = True
             ) -> dict[Range, dict[str, np.ndarray]]:
    """For each range of a column's values: buckets `b` in ascending order with group, count and extremes."""
    used = sorted({i for i, _, _ in ranges})
    rows = df.select(group.cast("long").alias("g"), *[cols[i].cast("double").alias(f"v{i}") for i in used])
    names = ["k", "b", "g", "n", "lo", "hi"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).dictionary_encode("encode")
            code = codes.indices.to_numpy()
            found = []
            for i in used:
                values = batch.column(f"v{i}").to_numpy(zero_copy_only=False)
                for k, (column, lo, hi) in enumerate(ranges):
                    inside = np.flatnonzero((values >= lo) & (values <= hi)) if column == i else ()
                    if len(inside):
                        x, g = values[inside], code[inside]
                        order = np.lexsort((x, g)) if len(codes.dictionary) > 1 else np.argsort(x)
                        x, g = x[order], g[order]
                        b = _buckets(x, lo, hi, even)
                        first = np.flatnonzero(np.r_[True, (b[1:] != b[:-1]) | (g[1:] != g[:-1])])
                        last = np.r_[first[1:], len(x)]
                        found.append((np.full(len(first), k, np.int32), b[first], g[first], last - first, x[first], x[last - 1]))
            if found:
                k, b, g, n, lo, hi = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(k), pa.array(b), codes.dictionary.take(pa.array(g)), *map(pa.array, (n, lo, hi))], names=names)

    counts = rows.mapInArrow(run, "k int, b int, g long, n long, lo double, hi double").groupBy("k", "b", "g").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).toArrow().sort_by([("k", "ascending"), ("b", "ascending")])
    cuts = np.searchsorted(counts["k"].to_numpy(), np.arange(len(ranges) + 1))
    held = {name: np.array(counts["g"].to_pylist(), object) if name == "g" else counts[name].to_numpy() for name in names[1:]}
    return {r: {name: x[a:b] for name, x in held.items()} for r, a, b in zip(ranges, cuts[:-1], cuts[1:], strict=True)}


def _selected(df: DataFrame, cols: Sequence[Column], probs: Sequence[float], group: Column,
              sets: Callable[[list], list], member: Callable[[np.ndarray, object], np.ndarray]) -> dict:
    """{(set, column index): [quantile per prob, or None when no values]}.

    `sets` lists the sets of rows for the groups that were found, and `member` says which groups belong to one.
    Every row is counted once, under its own group.
    """
    everything = [(i, -math.inf, math.inf) for i in range(len(cols) + 1)]
    counts = _counted(df, [*cols, F.lit(0.0)], group, everything)
    wanted = sets(list(dict.fromkeys(counts[everything[-1]]["g"])))
    size = {(s, i): int(counts[everything[i]]["n"][member(counts[everything[i]]["g"], s)].sum())
            for s in wanted for i in range(len(cols))}
    # For each wanted rank: the range of values that holds it, and how many values of the set lie below.
    ranks = {(s, i, k): (-math.inf, math.inf, 0) for (s, i), n in size.items() if n
             for p in probs for k in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}
    passes = 1
    while ranks:
        for (s, i, rank), (lo, hi, below) in ranks.items():
            if lo < hi:
                found = counts[i, lo, hi]
                n = np.where(member(found["g"], s), found["n"], 0)
                b = found["b"][np.searchsorted(np.cumsum(n), rank - below, "right")]
                first, last = np.searchsorted(found["b"], [b, b + 1])
                ranks[s, i, rank] = (float(found["lo"][first:last].min()), float(found["hi"][first:last].max()),
                                     below + int(n[:first].sum()))
        still = sorted({(i, lo, hi) for (_, i, _), (lo, hi, _) in ranks.items() if lo < hi})
        if not still:
            break
        counts = _counted(df, cols, group, still, passes <= EVEN_PASSES)
        passes += 1

    def quantile(s: object, i: int, p: float) -> float:
        at = p * (size[s, i] - 1)
        low, high = ranks[s, i, math.floor(at)][0], ranks[s, i, math.ceil(at)][0]
        return low + (at - math.floor(at)) * (high - low)

    return {(s, i): [quantile(s, i, p) for p in probs] if n else None for (s, i), n in size.items()}


def exact_quantiles(df: DataFrame, cols: Sequence[Column], probs: Sequence[float],
                    group: Column | None = None) -> dict:
    """{(group value, column index): [quantile per prob]} for columns that have values in the group."""
    found = _selected(df, cols, probs, F.lit(None) if group is None else group, lambda groups: groups,
                      lambda groups, one: groups == one)
    return {key: values for key, values in found.items() if values is not None}


def complement_quantiles(df: DataFrame, cols: Sequence[Column], probs: Sequence[float], fold: Column
                         ) -> dict[int, list[list[float] | None]]:
    """{fold: quantiles of each column over the rows of all other folds}; None for a column without values.

    Every row is counted once, under its own fold. As counts can be taken apart, those of all rows less
    those of a fold tell where the quantiles of the others lie, so no row is copied into training sets.
    """
    found = _selected(df, cols, probs, fold, lambda folds: sorted(f for f in folds if f is not None),
                      lambda folds, left_out: folds != left_out)
    return {s: [found[s, i] for i in range(len(cols))] for s in dict.fromkeys(s for s, _ in found)}


def column_quantiles(df: DataFrame, cols: Sequence[Column], probs: Sequence[float]
                     ) -> list[list[float] | None]:
    """Per column, its quantiles (None when the column has no values)."""
    res = exact_quantiles(df, cols, probs)
    return [res.get((None, i)) for i in range(len(cols))]
