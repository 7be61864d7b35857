"""Placement of keys on shards through a lookup table filled by permutations.

Each shard has its own order of preference over the slots of a table of prime size. The shards
take turns, each claiming its best free slot, until the table is full. All shards get an equal
number of slots (give or take one turn), and when a shard joins or leaves, few slots change hands.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime well above 100 slots for each of the default shards.
SLOTS = 65_537


def slot_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The shard's position in `shards` for each slot; `slots` must be a prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and no more than the slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"slots must be a prime number, not {slots}")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    slot = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[slot[shard]] >= 0:
                slot[shard] = (slot[shard] + skip[shard]) % slots
            table[slot[shard]] = shard
            free -= 1
            if not free:
                break
    return np.array(table, np.int32)


def place_on_shards(rows: DataFrame, shards: list[str], key_column: str = "doc_id",
                    slots: int = SLOTS) -> DataFrame:
    """Return the key column with the slot and the shard of each row.

    Equal keys get equal shards, null keys included. The broadcast table has `slots` rows,
    whatever the input's size, and no row is shuffled.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(k, shards[s]) for k, s in enumerate(slot_table(shards, slots).tolist())], "slot int, shard string")
    placed = rows.select(F.col(key_column).alias(key_column),
                         F.pmod(F.xxhash64(key_column), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(key_column, "slot", "shard")


def place_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 64, of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return place_on_shards(docs, [f"shard-{k:03d}" for k in range(64)])
