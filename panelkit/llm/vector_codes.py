"""Compression of vectors to short codes, by product quantization with member-resident Lloyd rounds.

A vector is cut into equal parts, and each part position has a codebook of a few entries; the code
of a vector names the nearest entry for each of its parts. The codebooks are found by Lloyd's
rounds. Between rounds a part lives with the owner of its entry: rows are dealt by position, entry
and a salt that splits entries with many members. Each owner measures its members against the new
codebook, and only the parts that change their entry go through the next shuffle. All arithmetic
is on whole numbers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components beyond this count as this, so that squares and sums stay within 64 bits.
LARGEST = 1 << 28
#: Members that one owner holds at most, by expectation.
OWNED = 500_000
#: Labels up to this number are sent to all tasks with their sums.
BROADCAST_LABELS = 100_000

MEMBER = "row long, part int, entry int, moved boolean, error long, place binary, id {id}, label {label}"


def _usable(vector: Column, length: int | None = None) -> Column:
    """True if all components are finite numbers (and there are as many as there should be)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) == length if length else F.size(vector) > 0), F.lit(False))


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int32)


def nearest_entries(places: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest of the entries, the first of equally near ones, and its squared distance."""
    best = np.zeros(len(places), np.int32)
    least = np.full(len(places), np.iinfo(np.int64).max)
    for k, entry in enumerate(entries):
        distance = ((places.astype(np.int64) - entry) ** 2).sum(axis=1)
        closer = distance < least
        best[closer], least[closer] = k, distance[closer]
    return best, least


def _cut(vectors: DataFrame, parts: int, scale: int, schema: str) -> DataFrame:
    """The parts of all vectors, without an entry yet; id and label stand in a vector's first part only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            values = _whole(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, -1), scale)
            for part, places in enumerate(np.split(values, parts, axis=1)):
                width = places.shape[1] * 4
                held = np.ascontiguousarray(places)
                named = [batch.column(c) if not part else pa.nulls(n, batch.column(c).type) for c in ("id", "label")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(np.full(n, part, np.int32)), pa.array(np.full(n, -1, np.int32)),
                     pa.array(np.ones(n, bool)), pa.array(np.zeros(n, np.int64)),
                     pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), n, [None, pa.py_buffer(held)])
                     .cast(pa.binary()), *named],
                    names=["row", "part", "entry", "moved", "error", "place", "id", "label"])

    return vectors.mapInArrow(run, schema)


def _places(batch: pa.RecordBatch) -> np.ndarray:
    """The components of a batch of parts, one row each."""
    return np.frombuffer(b"".join(batch.column("place").to_pylist()), np.int32).reshape(batch.num_rows, -1)


def _assign(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Give each part its nearest entry, and note whether that is another one than before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places, part = _places(batch), batch.column("part").to_numpy()
            entry, error = np.zeros(len(part), np.int32), np.zeros(len(part), np.int64)
            for k in np.unique(part):
                at = part == k
                entry[at], error[at] = nearest_entries(places[at], codebooks[k])
            moved = entry != batch.column("entry").to_numpy()
            new = {"entry": entry, "moved": moved, "error": error}
            yield pa.RecordBatch.from_arrays([pa.array(new[name]) if name in new else batch.column(name)
                                              for name in batch.schema.names], names=batch.schema.names)

    return members.mapInArrow(run, members.schema)


def _sums(members: DataFrame) -> DataFrame:
    """(part, entry, at, total, n): for each used entry the sum of each component over its members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places = _places(batch).astype(np.int64)
            keys = batch.column("part").to_numpy().astype(np.int64) << 32 | batch.column("entry").to_numpy()
            found, member, n = np.unique(keys, return_inverse=True, return_counts=True)
            total = np.zeros((len(found), places.shape[1]), np.int64)
            np.add.at(total, member, places)
            width = places.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat((found >> 32).astype(np.int32), width)),
                 pa.array(np.repeat((found & 0xFFFFFFFF).astype(np.int32), width)),
                 pa.array(np.tile(np.arange(width, dtype=np.int32), len(found))), pa.array(total.ravel()),
                 pa.array(np.repeat(n, width))], names=["part", "entry", "at", "total", "n"])

    sums = members.select("part", "entry", "place").mapInArrow(run, "part int, entry int, at int, total long, n long")
    return sums.groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def _settle(members: DataFrame, largest: int) -> DataFrame:
    """Send the parts that changed their entry to its owner; all others stay where they are."""
    salt = F.pmod(F.xxhash64("row"), F.lit(-(-largest // OWNED)))
    return members.filter("not moved").unionAll(members.filter("moved").repartition("part", "entry", salt))


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, in decimal with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """One row per vector, and the codebooks as an array of (part, entry, component).

    The rows hold the id, the label, codes (the entry of each part, in order) and error (the squared
    distance between the vector and its code). Components count as floor(scale * x). The codebooks
    start as the parts of the vectors with the smallest ids; equally near entries give way to the
    first one, and entries without members stay as they are.

    Left out are null vectors, those with null or infinite components or NaN, and those with another
    length than the vector of the smallest id. Rows that repeat an id are vectors of their own. With
    fewer vectors than entries the codebooks are smaller. Without any, both results are empty. The
    length must be a multiple of `parts`.
    """
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    source = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                            F.col(vector_column).cast("array<double>").alias("vector"))
    kinds = {name: source.schema[name].dataType.simpleString() for name in ("id", "label")}
    first = source.filter(_usable(F.col("vector"))).orderBy("id", "vector").limit(entries).select("vector").collect()
    if not first:
        nothing = source.limit(0).select(F.col("id").alias(id_column), F.col("label").alias(label_column),
                                         F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return nothing, np.zeros((parts, 0, 0), np.int64)
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = source.filter(_usable(F.col("vector"), length)).orderBy("id", "vector").limit(entries) \
        .select("vector").collect()
    codebooks = _whole(np.array([row.vector for row in start]), scale).astype(np.int64) \
        .reshape(len(start), parts, -1).transpose(1, 0, 2).copy()

    rows = source.filter(_usable(F.col("vector"), length)).withColumn("row", F.monotonically_increasing_id())
    members = _cut(rows, parts, scale, MEMBER.format(**kinds))
    for turn in range(rounds):
        settled = scratch.save(_assign(members, codebooks), f"members-{turn}")
        scratch.drop(f"members-{turn - 1}")
        sums = _sums(settled).collect()  # one row for each component of the codebooks
        for part, entry, at, total, n in sums:
            codebooks[part, entry, at] = total // n
        members = _settle(settled, max(row.n for row in sums))
    coded = _assign(members, codebooks)
    together = coded.groupBy("row").agg(
        F.max(F.when(F.col("part") == 0, F.col("id"))).alias(id_column),
        F.max(F.when(F.col("part") == 0, F.col("label"))).alias(label_column),
        F.transform(F.sort_array(F.collect_list(F.struct("part", "entry"))), lambda x: x["entry"]).alias("codes"),
        F.sum("error").alias("error"))
    return together.drop("row"), codebooks


def compress_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings in hex digits, with their errors, alone and summed over each label."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    coded = Scratch(spark, "embedding-codes").save(coded, "codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    sums = F.broadcast(sums) if sums.count() <= BROADCAST_LABELS else sums
    code = F.array_join(F.transform("codes", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
