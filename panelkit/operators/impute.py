"""Missing-value operators: constant fill and nearest-neighbour imputation.

Fitted fills (median, mode) are Spark ML stages in `panelkit.operators.stages`.
`knn_impute` suits small dimension tables; `tiled_knn_impute` is the same
neighbour rule for large, skewed blocks such as a whole state of the panel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelkit.sources.stages import ScratchTable


def fill_constant(df: DataFrame, value: float = 0.0, cols: Sequence[str] | None = None,
                  cast: str | None = None) -> DataFrame:
    """Fill missing values with a constant, then optionally cast (e.g. to long)."""
    cols = list(cols) if cols is not None else df.columns
    out = df.fillna(value, subset=cols)
    if cast:
        out = out.select(*[F.floor(F.col(c)).cast(cast).alias(c) if c in cols else F.col(c)
                           for c in out.columns])
    return out


def _long_values(df: DataFrame, keys: list[str], cols: Sequence[str]) -> DataFrame:
    """One row per (keys, column name, value) -- the table unpivoted."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(f"`{c}`").cast("double").alias("v"))
        for c in cols])).alias("e")
    return df.select(*keys, cells).select(*keys, "e.col", "e.v")


def knn_impute(df: DataFrame, id_col: str, cols: Sequence[str], k: int = 5,
               block: str | None = None) -> DataFrame:
    """Fill each null cell with the plain mean of its k nearest donors.

    Donors for a cell in column c are the other rows of the same block with c
    present. The distance between two rows runs over the columns both have:
    sqrt(p / q * sum of squared differences), p = len(cols), q = shared count;
    rows sharing no column are no donors. Ties go to the smaller `id_col`, which
    should be the input position. Imputed values never donate. A cell with no
    donor takes the column mean of its block.

    The pair table is receivers x donors per block, so blocks must be bounded:
    this is the operator for dimension tables and other small blocks.
    """
    cols = list(cols)
    p = float(len(cols))
    blk = [block] if block else []
    keys = [id_col, *blk]
    long = _long_values(df, keys, cols)
    present = long.where(F.col("v").isNotNull())
    missing = long.where(F.col("v").isNull()).select(*keys, "col")

    receivers = missing.select(*keys).distinct()
    r = present.join(receivers, keys, "left_semi").select(
        F.col(id_col).alias("r_id"), *blk, "col", F.col("v").alias("rv"))
    d = present.select(F.col(id_col).alias("d_id"), *blk, "col", F.col("v").alias("dv"))
    pairs = (r.join(d, [*blk, "col"]).where(F.col("r_id") != F.col("d_id"))
              .groupBy("r_id", "d_id")
              .agg(F.sum((F.col("rv") - F.col("dv")) ** 2).alias("ssd"),
                   F.count(F.lit(1)).alias("q"))
              .select("r_id", "d_id", F.sqrt(F.lit(p) / F.col("q") * F.col("ssd")).alias("dist")))

    cells = missing.select(F.col(id_col).alias("r_id"), *blk, "col")
    donor_values = d.select("d_id", *[F.col(b).alias(f"_d_{b}") for b in blk],
                            F.col("col").alias("dcol"), "dv")
    cond = (F.col("d_id") == F.col("pd_id")) & (F.col("col") == F.col("dcol"))
    for b in blk:
        cond = cond & (F.col(b) == F.col(f"_d_{b}"))
    candidates = (cells.join(pairs.withColumnRenamed("d_id", "pd_id"), "r_id")
                  .join(donor_values, cond, "inner"))
    ranked = candidates.withColumn(
        "_rk", F.row_number().over(
            Window.partitionBy("r_id", "col").orderBy(F.col("dist"), F.col("pd_id"))))
    imputed = (ranked.where(F.col("_rk") <= k)
               .groupBy("r_id", "col").agg(F.avg("dv").alias("fill")))

    col_means = present.groupBy(*blk, "col").agg(F.avg("v").alias("mean"))
    fills = (cells.join(imputed, ["r_id", "col"], "left")
             .join(col_means, [*blk, "col"], "left")
             .select(F.col("r_id").alias(id_col), "col",
                     F.coalesce(F.col("fill"), F.col("mean")).alias("fill")))
    wide = fills.groupBy(id_col).pivot("col", cols).agg(F.first("fill"))
    wide = wide.select(id_col, *[F.col(f"`{c}`").alias(f"_fill_{i}") for i, c in enumerate(cols)])
    out = df.join(wide, id_col, "left")
    return out.select(*[
        F.coalesce(F.col(f"`{c}`").cast("double"), F.col(f"_fill_{cols.index(c)}")).alias(c)
        if c in cols else F.col(f"`{c}`") for c in df.columns])


def _tile_neighbours(id_col: str, cols: list[str], targets: list[str], k: int,
                     cells_per_step: int = 2_000_000, bounds: bool = False):
    """Per-tile search: the k nearest donors of each receiver cell inside one tile.

    Returns a cogroup function over (receivers, donors) pandas frames that emits
    at most k candidate rows (r_id, col, d_id, dist, v) per receiver and target.
    Distances are accumulated column by column in feed order, so equal rows give
    bit-equal distances and ties fall to the smaller donor id. With `bounds`, it
    emits one row per receiver cell instead: the k-th smallest distance in the
    tile (infinite when the tile has fewer than k donors), an upper bound on the
    cell's true k-th distance.
    """
    p = float(len(cols))
    t_idx = [cols.index(c) for c in targets]
    empty = pd.DataFrame({"r_id": pd.Series([], dtype="int64"),
                          "col": pd.Series([], dtype="int32"),
                          "d_id": pd.Series([], dtype="int64"),
                          "dist": pd.Series([], dtype="float64"),
                          "v": pd.Series([], dtype="float64")})

    def run(receivers: pd.DataFrame, donors: pd.DataFrame) -> pd.DataFrame:
        if receivers.empty or donors.empty:
            return empty
        rid = receivers[id_col].to_numpy(np.int64)
        did = donors[id_col].to_numpy(np.int64)
        r_all = receivers[cols].to_numpy(np.float64, na_value=np.nan)
        d_val = donors[cols].to_numpy(np.float64, na_value=np.nan)
        d_has = ~np.isnan(d_val)
        step = max(1, cells_per_step // len(did))
        parts = []
        for start in range(0, len(rid), step):
            r_val = r_all[start:start + step]
            r_has = ~np.isnan(r_val)
            ssd = np.zeros((len(r_val), len(did)))
            q = np.zeros((len(r_val), len(did)), dtype=np.int32)
            for j in range(len(cols)):
                both = r_has[:, j][:, None] & d_has[:, j][None, :]
                diff = r_val[:, j][:, None] - d_val[:, j][None, :]
                ssd += np.where(both, diff * diff, 0.0)
                q += both
            with np.errstate(divide="ignore", invalid="ignore"):
                dist = np.sqrt(p / q * ssd)
            dist[q == 0] = np.inf
            dist[rid[start:start + step][:, None] == did[None, :]] = np.inf
            for t, j in enumerate(t_idx):
                need = np.flatnonzero(~r_has[:, j])
                if need.size == 0:
                    continue
                dj = np.where(d_has[:, j][None, :], dist[need], np.inf)
                if bounds:
                    kth = (np.partition(dj, k - 1, axis=1)[:, k - 1] if dj.shape[1] >= k
                           else np.full(len(need), np.inf))
                    parts.append(pd.DataFrame({
                        "r_id": rid[start:start + step][need],
                        "col": np.full(len(need), t, dtype=np.int32),
                        "d_id": np.zeros(len(need), dtype=np.int64), "dist": kth,
                        "v": np.zeros(len(need))}))
                    continue
                if dj.shape[1] > k:
                    kth = np.partition(dj, k - 1, axis=1)[:, k - 1:k]
                    cand = (dj <= kth) & np.isfinite(dj)
                else:
                    cand = np.isfinite(dj)
                rr, cc = np.nonzero(cand)
                dd, ii = dj[rr, cc], did[cc]
                order = np.lexsort((ii, dd, rr))
                rr, cc, dd, ii = rr[order], cc[order], dd[order], ii[order]
                pos = np.arange(len(rr))
                first = np.r_[True, rr[1:] != rr[:-1]] if len(rr) else np.zeros(0, bool)
                rank = pos - np.maximum.accumulate(np.where(first, pos, 0))
                keep = rank < k
                parts.append(pd.DataFrame({
                    "r_id": rid[start:start + step][need][rr[keep]],
                    "col": np.full(int(keep.sum()), t, dtype=np.int32),
                    "d_id": ii[keep], "dist": dd[keep], "v": d_val[cc[keep], j]}))
        return pd.concat(parts, ignore_index=True) if parts else empty

    return run


def tiled_knn_impute(df: DataFrame, id_col: str, block: str, cols: Sequence[str],
                     targets: Sequence[str] | None = None, k: int = 5,
                     receivers_per_tile: int = 4096, donors_per_tile: int = 32768
                     ) -> DataFrame:
    """Fill null `targets` cells with the plain mean of their k nearest donors.

    Same rule as `knn_impute`: distance over the `cols` both rows have,
    sqrt(p / q * sum of squared differences); donors are other rows of the same
    block with the target present; ties to the smaller `id_col`; imputed values
    never donate. A cell without donors stays null (no column-mean fallback).

    The search is exact and needs no pair table. Per block, receivers (rows with
    a null target) are hashed into ceil(R / receivers_per_tile) chunks and donors
    into ceil(D / donors_per_tile) chunks; each receiver chunk meets each donor
    chunk in one cogrouped pandas task that keeps only the k best donors per
    cell. A block holding a third of all rows therefore spreads over many
    bounded tasks instead of one. The per-cell merge of tile winners is a
    row_number filter, which Spark limits map-side before its shuffle. Rows
    without a null target never leave their partition: they are unioned back
    unchanged. Work is receivers x donors per block, as for any exact search
    under a distance whose dimensions change with the pair.
    """
    cols = list(cols)
    targets = list(targets) if targets is not None else cols
    needs = F.lit(False)
    gives = F.lit(False)
    for c in targets:
        needs = needs | F.col(c).isNull()
        gives = gives | F.col(c).isNotNull()
    feats = [F.col(c).cast("double").alias(c) for c in cols]

    sizes = (df.groupBy(block)
               .agg(F.sum(needs.cast("long")).alias("_nr"), F.sum(gives.cast("long")).alias("_nd"))
               .select(block,
                       F.greatest(F.lit(1), F.ceil(F.col("_nr") / receivers_per_tile)).alias("_rt"),
                       F.greatest(F.lit(1), F.ceil(F.col("_nd") / donors_per_tile)).alias("_dt")))
    receivers = (df.where(needs).select(id_col, block, *feats).join(sizes, block)
                   .select(id_col, block, *cols,
                           F.pmod(F.xxhash64(id_col), F.col("_rt")).alias("_rc"),
                           F.explode(F.sequence(F.lit(0), F.col("_dt") - 1)).alias("_dc")))
    donors = (df.where(gives).select(id_col, block, *feats).join(sizes, block)
                .select(F.col(id_col).alias(id_col), F.col(block).alias(block),
                        *[F.col(c).alias(c) for c in cols],
                        F.explode(F.sequence(F.lit(0), F.col("_rt") - 1)).alias("_rc"),
                        F.pmod(F.xxhash64(id_col), F.col("_dt")).alias("_dc")))
    tile = [block, "_rc", "_dc"]
    found = (receivers.groupBy(*tile).cogroup(donors.groupBy(*tile))
             .applyInPandas(_tile_neighbours(id_col, cols, targets, k),
                            "r_id long, col int, d_id long, dist double, v double"))
    best = Window.partitionBy("r_id", "col").orderBy("dist", "d_id")
    fills = (found.withColumn("_rk", F.row_number().over(best)).where(F.col("_rk") <= k)
                  .groupBy("r_id", "col").agg(F.avg("v").alias("fill")))
    wide = fills.groupBy(F.col("r_id").alias(id_col)).agg(*[
        F.max(F.when(F.col("col") == t, F.col("fill"))).alias(f"_fill_{t}")
        for t in range(len(targets))])
    filled = df.where(needs).join(wide, id_col, "left").select(*[
        F.coalesce(F.col(c), F.col(f"_fill_{targets.index(c)}")).alias(c) if c in targets
        else F.col(c) for c in df.columns])
    return df.where(~needs).unionByName(filled)


class _Chunks:
    """The donors of every block, cut into chunks by value, once for each column to search by.

    For a column to search by, donors with a value in it are cut by that value, those without it by the
    next column, and those without any lie in a chunk of their own. `found` has a row per block: its
    number of donors `n`, and for each column the number with a value and quantiles of the values.
    """

    def __init__(self, found: Sequence[Row], columns: int, size: int) -> None:
        self.parts: dict = {}
        self.total = 0
        for block, n, *some in found:
            held, cuts = some[::2], [np.unique(np.array(q or [], float)) for q in some[1::2]]
            for v in range(columns):
                parts = []
                for c in (*range(v, columns), *range(v)):
                    wanted = (held[c] if c == v else n - held[v]) // size
                    few = cuts[c][np.linspace(0, len(cuts[c]) - 1, wanted + 2)[1:-1].astype(int)] \
                        if wanted < len(cuts[c]) else cuts[c]
                    parts.append((c, few, self.total))
                    self.total += len(few) + 1
                parts.append((None, np.zeros(0), self.total))
                self.total += 1
                self.parts[block, v] = parts
        self.first = np.arange(self.total + 1)

    def split(self, counts: dict[int, int], size: int) -> None:
        """Number the tiles: chunks with more than twice the wanted donors have several, empty ones none."""
        held = np.array([counts.get(k, 0) for k in range(self.total)], np.int64)
        self.first = np.concatenate([[0], np.cumsum(-(-held // (2 * size)))])

    def chunks(self, block: object, v: int, x: np.ndarray) -> np.ndarray:
        """The chunk of each donor (a column of `x`)."""
        out, rest = np.zeros(x.shape[1], np.int64), np.arange(x.shape[1])
        for c, cuts, start in self.parts[block, v]:
            has = np.ones(len(rest), bool) if c is None else ~np.isnan(x[c, rest])
            out[rest[has]] = start + (0 if c is None else np.searchsorted(cuts, x[c, rest[has]]))
            rest = rest[~has]
        return out

    def tile(self, chunk: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """One tile of each chunk, by hash of the id; -1 for a chunk without donors."""
        n = self.first[chunk + 1] - self.first[chunk]
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        return np.where(n > 0, self.first[chunk] + mixed % np.maximum(n, 1), -1)

    def within(self, block: object, v: int, x: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and tiles of all donors that may lie within `width` of each receiver (a column of `x`)."""
        rows, tiles = [], []
        for c, cuts, start in self.parts[block, v]:
            low, high = np.zeros(len(width), np.int64), np.full(len(width), len(cuts))
            if c is not None:
                near = np.isfinite(width) & ~np.isnan(x[c])
                low[near] = np.searchsorted(cuts, x[c, near] - width[near])
                high[near] = np.searchsorted(cuts, x[c, near] + width[near])
            low, n = self.first[start + low], self.first[start + high + 1] - self.first[start + low]
            rows.append(np.repeat(np.arange(len(n)), n))
            tiles.append(np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n))
        return np.concatenate(rows), np.concatenate(tiles)


def _dealt(rows: DataFrame, block: str, by: Sequence[str], place: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The rows, each as often as `place` says, with a number `_tile`.

    `place` gets a block, the values of the columns `by` and the batch's rows of that block.
    """
    schema = StructType([*rows.schema.fields, StructField("_tile", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                part = batch.slice(first, 2048)
                blocks = part.column(block).dictionary_encode()
                code = blocks.indices.fill_null(-1).to_numpy(zero_copy_only=False)
                for k, name in enumerate(blocks.dictionary.to_pylist()):
                    some = part.take(pa.array(np.flatnonzero(code == k)))
                    x = np.array([some.column(c).to_numpy(zero_copy_only=False) for c in by], float)
                    at, tile = place(name, x, some)
                    out = some.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([*out.columns, pa.array(tile)], names=schema.names)

    return rows.mapInArrow(run, schema)


def banded_knn_impute(df: DataFrame, id_col: str, block: str, cols: Sequence[str],
                      targets: Sequence[str] | None = None, k: int = 5,
                      sort_col: str | None = None, donors_per_chunk: int = 4096,
                      receivers_per_tile: int = 4096, accuracy: int = 10_000) -> DataFrame:
    """`tiled_knn_impute` with exact pruning of far donors; same results.

    Over columns both rows have, the distance is at least |a_s - b_s| for any
    shared column s, because p / q >= 1. So, with donors of a block cut into
    chunks ordered by one column s (approximate quantiles give the cuts; chunks
    are split further by hash so tied values cannot overload one), a receiver
    cell needs only the chunks meeting [r_s - U, r_s + U], where U is any upper
    bound on its k-th distance:

    1. bound: each receiver is scored against donors of its home chunk only; the
       k-th distance there is U (infinite when there are too few donors);
    2. search: receivers are sent to the chunks of their band and tiles are
       scored exactly as in `tiled_knn_impute`; the tile winners merge by a
       map-side limited row-number filter.

    Receivers and donors without a value in s are matched by a second column, for
    which donors are cut into chunks once more. Donors are sent to a chunk once
    for every `receivers_per_tile` receivers that visit it, so what is shuffled
    grows with the rows and not with receivers times donors.

    `sort_col` defaults to the column of largest variance, which makes bands
    narrowest; the second column is the next by variance.
    """
    cols = list(cols)
    targets = list(targets) if targets is not None else cols
    spread = df.agg(*[F.var_pop(F.col(c).cast("double")).alias(f"_v{i}")
                      for i, c in enumerate(cols)]).collect()[0]
    order = [cols[i] for i in sorted(range(len(cols)), key=lambda i: (-(spread[i] or 0.0), i))]
    by = list(dict.fromkeys([*([sort_col] if sort_col else []), *order]))[:2]
    needs = F.lit(False)
    gives = F.lit(False)
    for c in targets:
        needs = needs | F.col(c).isNull()
        gives = gives | F.col(c).isNotNull()
    lines = df.select(F.col(id_col).cast("long").alias(id_col), block, *[F.col(c).cast("double").alias(c) for c in cols])
    donors, receivers = lines.where(gives), lines.where(needs)

    most = donors.groupBy(block).count().agg(F.max("count")).collect()[0][0] or 1
    probs = [i / (most // donors_per_chunk + 1) for i in range(1, most // donors_per_chunk + 1)]
    cuts = [F.percentile_approx(c, probs, accuracy) if probs else F.array().cast("array<double>") for c in by]
    chunks = _Chunks(donors.groupBy(block).agg(F.count("*"), *[x for c, q in zip(by, cuts, strict=True) for x in (F.count(c), q)])
                     .collect(), len(by), donors_per_chunk)

    def in_chunks(name: object, x: np.ndarray, _: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.tile(np.arange(x.shape[1]), len(by)), np.concatenate([chunks.chunks(name, v, x) for v in range(len(by))])

    counts = _dealt(donors.select(block, *by), block, by, in_chunks).groupBy("_tile").count().collect()
    chunks.split({r[0]: r[1] for r in counts}, donors_per_chunk)

    def in_tiles(name: object, x: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        at, chunk = in_chunks(name, x, batch)
        return at, chunks.tile(chunk, batch.column(id_col).to_numpy()[at])

    def at_home(name: object, x: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tile, ids = np.full(x.shape[1], -1), batch.column(id_col).to_numpy()
        for v in reversed(range(len(by))):
            has = np.flatnonzero(~np.isnan(x[v])) if (name, v) in chunks.parts else np.zeros(0, np.int64)
            tile[has] = chunks.tile(chunks.chunks(name, v, x[:, has]), ids[has]) if len(has) else -1
        at = np.flatnonzero(tile >= 0)
        return at, tile[at]

    def in_reach(name: object, x: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        width = batch.column("_width").to_numpy(zero_copy_only=False)
        found = [(np.zeros(0, np.int64),) * 2]
        view = np.where(np.isnan(x).all(axis=0), 0, np.argmin(np.isnan(x), axis=0))
        for v in np.unique(view).tolist() if (name, 0) in chunks.parts else []:
            some = np.flatnonzero(view == v)
            rows, tiles = chunks.within(name, v, x[:, some], width[some])
            found.append((some[rows], tiles))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def scored(visits: DataFrame, bounds: bool) -> DataFrame:
        tile = ["_tile", "_part"]
        shares = visits.groupBy("_tile").agg(F.ceil(F.count("*") / receivers_per_tile).alias("_share")).collect()
        shares = F.broadcast(df.sparkSession.createDataFrame([tuple(r) for r in shares], "_tile long, _share long"))
        r = visits.join(shares, "_tile").select(id_col, *cols, "_tile", F.pmod(F.xxhash64(id_col), "_share").alias("_part"))
        d = _dealt(donors, block, by, in_tiles).join(shares, "_tile").select(
            id_col, *cols, "_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_share") - 1)).alias("_part"))
        return r.groupBy(*tile).cogroup(d.groupBy(*tile)).applyInPandas(
            _tile_neighbours(id_col, cols, targets, k, bounds=bounds), "r_id long, col int, d_id long, dist double, v double")

    # 1. Upper bounds from the home chunk. Both the visits and their number are read from them, so they are stored.
    bounds = (scored(_dealt(receivers, block, by, at_home), True)
              .groupBy(F.col("r_id").alias(id_col)).agg(F.max("dist").alias("_bound"), F.count("col").alias("_nb")))
    bounds = ScratchTable(bounds, "neighbour-bounds").read()
    needed = sum((F.col(c).isNull().cast("int") for c in targets), F.lit(0))
    # Rounding can put a computed distance an ulp or two below |r_s - d_s|.
    width = F.when(F.col("_nb") == needed, F.col("_bound") * F.lit(1.0 + 1e-9) + F.lit(1e-300))
    reach = receivers.join(bounds, id_col, "left").select(
        *receivers.columns, F.coalesce(width, F.lit(float("inf"))).alias("_width"))

    # 2. Exact search among all donors within the bounds.
    found = scored(_dealt(reach, block, by, in_reach), False)
    best = Window.partitionBy("r_id", "col").orderBy("dist", "d_id")
    fills = (found.withColumn("_rk", F.row_number().over(best)).where(F.col("_rk") <= k)
                  .groupBy("r_id", "col").agg(F.avg("v").alias("fill")))
    wide = fills.groupBy(F.col("r_id").alias(id_col)).agg(*[
        F.max(F.when(F.col("col") == t, F.col("fill"))).alias(f"_fill_{t}")
        for t in range(len(targets))])
    filled = df.where(needs).join(wide, id_col, "left").select(*[
        F.coalesce(F.col(c), F.col(f"_fill_{targets.index(c)}")).alias(c) if c in targets
        else F.col(c) for c in df.columns])
    return df.where(~needs).unionByName(filled)
