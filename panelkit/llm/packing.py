"""Packing of texts into training sequences of a fixed number of tokens, by bulk-synchronous best fit.

Texts become token ids and end with an end token; longer ones are cut into full pieces and a first,
shorter one. The other pieces share sequences. In every round the waiting pieces and the gaps of
the open sequences are sorted by size over all tasks, the largest first. Each task sweeps over its
range and gives each piece its successor, the smallest gap that holds it. Pieces that find none
there are matched with gaps left over in the ranges of larger sizes: ranks decide who gets which,
so no two pieces claim one gap. Then the gaps are updated, and the next round begins.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch

CAPACITY, END_ID = 1024, 2
VOCABULARY = "byte_bpe_50k.json"

#: How byte-level vocabularies split texts before merging: contractions, letters, digits, other signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GAP, WAITING, PLACED = 0, 1, 2
#: gap: a sequence `key` with room for `size`; waiting: a piece `key` of that size; placed: a piece at
#: `offset` of a sequence. part and turn number the leftovers of a sweep.
STATE = "kind int, size int, key long, sequence long, offset int, part int, turn long"


@lru_cache(1)
def byte_vocabulary(content: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer file (JSON) with a byte-level vocabulary, whose ids are merge ranks.

    Strings of special tokens count as ordinary text.
    """
    known = json.loads(content)
    steps = [known.get("normalizer"), known["model"]["type"], known["pre_tokenizer"]["type"],
             known["pre_tokenizer"]["add_prefix_space"]]
    if steps != [None, "BPE", "ByteLevel", False]:
        raise ValueError("only plain byte-level vocabularies are supported")
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [b for b in range(256) if 33 <= b < 127 or 161 <= b and b != 173]
    signs = {chr(b): b for b in printable} | {
        chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    special = {token["content"] for token in known["added_tokens"]}
    ranks = {bytes(signs[c] for c in piece): rank for piece, rank in known["model"]["vocab"].items()
             if piece not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
              capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of all texts, in pieces of at most `capacity`: id, piece, start, length and ids.

    `vocabulary` is the content of a tokenizer file. ids holds unsigned 32-bit numbers, the lowest
    byte first. Only longer texts are cut, and only their first piece (0) may be shorter than the
    others. Null and empty texts are a single end token.
    """
    source = docs.select(F.col(id_column), F.col(text_column))
    schema = docs.select(id_column).schema.add("piece", "integer").add("start", "long").add("length", "long") \
        .add("ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_vocabulary(vocabulary).encode_to_numpy
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(first, 1000), []
                for row, text in enumerate(part.column(1).to_pylist()):
                    ids = np.append(encode(text or "", disallowed_special=()), end_id).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity), len(ids)]
                    rows += [(row, k, a, b - a, ids[a:b].tobytes())
                             for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                row, *columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *(
                    pa.array(values, kind) for values, kind in zip(
                        columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True))], names=schema.names)

    return source.mapInArrow(run, schema)


class Swept(NamedTuple):
    placed: list[tuple[int, int, int]]
    waiting: list[tuple[int, int]]
    gaps: list[tuple[int, int]]
    rests: list[tuple[int, int]]


def sweep(rows: Iterator[tuple[int, int, int]], capacity: int, opens: int) -> Swept:
    """Best fit over (size, kind, key), the largest sizes first and gaps before pieces of their size.

    A piece takes the smallest gap that holds it. If there is none, pieces of at least `opens` start
    a sequence, named like them; others wait. Returns placed (piece, sequence, offset), and as (size,
    key) the waiting pieces, the gaps that hold any later piece, and those too small to tell.
    """
    out = Swept([], [], [], [])
    # The smallest gap is on top; what is left of a used one comes back when the sizes are down to it.
    stack, rests = out.gaps, []
    for size, kind, key in rows:
        while rests and -rests[0][0] >= size:
            rest, sequence = heappop(rests)
            stack.append((-rest, sequence))
        if kind == GAP:
            stack.append((size, key))
            continue
        if not stack and size < opens:
            out.waiting.append((size, key))
            continue
        room, sequence = stack.pop() if stack else (capacity, key)
        out.placed.append((key, sequence, capacity - room))
        if room > size:
            heappush(rests, (size - room, sequence))
    out.rests.extend((-rest, sequence) for rest, sequence in rests)
    return out


def _sweep_ranges(state: DataFrame, capacity: int, opens: int) -> DataFrame:
    """Sort gaps and waiting pieces over all tasks, and let each task sweep over its range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        found = sweep((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)),
                      capacity, opens)
        key, sequence, offset = zip(*found.placed, strict=True) if found.placed else ((), (), ())
        groups = [(PLACED, [0] * len(key), key, sequence, offset, False)]
        for kind, rows, ranked in ((WAITING, found.waiting, True), (GAP, found.gaps, True), (GAP, found.rests, False)):
            size, key = zip(*rows, strict=True) if rows else ((), ())
            groups.append((kind, size, key, [0] * len(key), [0] * len(key), ranked))
        for kind, size, key, sequence, offset, ranked in groups:
            n = len(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * n, pa.int32()), pa.array(size, pa.int32()), pa.array(key, pa.int64()),
                 pa.array(sequence, pa.int64()), pa.array(offset, pa.int32()), pa.array([part] * n, pa.int32()),
                 pa.array(range(n) if ranked else [None] * n, pa.int64())], names=names)

    names = [column.split()[0] for column in STATE.split(", ")]
    order = [F.desc("size"), F.asc("kind"), F.asc("key")]
    return state.select("size", "kind", "key").repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(run, STATE)


def match_ranges(left: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Match what sweeps left over, by the number of waiting pieces and gaps in each part, in order.

    Returns runs (part and first turn of the pieces, part and last turn of the gaps, length). Pieces
    count up and gaps down: the largest piece gets the smallest gap of all ranges before its own.
    """
    runs, free = [], []
    for part, waiting, gaps in left:
        done = 0
        while done < waiting and free:
            other, turn = free[-1]
            n = min(waiting - done, turn + 1)
            runs.append((part, done, other, turn, n))
            done += n
            free[-1] = (other, turn - n)
            if n > turn:
                free.pop()
        if gaps:
            free.append((part, gaps - 1))
    return runs


def _match_leftovers(swept: DataFrame, runs: list[tuple[int, int, int, int, int]], capacity: int) -> DataFrame:
    """The state after waiting pieces took the gaps that the runs name."""
    tickets, rows = 0, []
    for part, first, other, last, n in runs:
        rows += [(WAITING, part, first, first + n - 1, tickets - first, 1),
                 (GAP, other, last - n + 1, last, tickets + last, -1)]
        tickets += n
    table = swept.sparkSession.createDataFrame(
        rows, "of_kind int, of_part int, first long, last long, base long, sign int")  # two rows for each run
    of = (F.col("kind") == F.col("of_kind")) & (F.col("part") == F.col("of_part")) & F.col("turn").between(F.col("first"), F.col("last")) \
        if rows else F.lit(False)
    dealt = swept.join(F.broadcast(table), of, "left").withColumn("ticket", F.col("base") + F.col("sign") * F.col("turn"))
    piece, gap = (dealt.filter((F.col("kind") == kind) & F.col("ticket").isNotNull()).select(
        "ticket", F.col("size").alias(f"size_{kind}"), F.col("key").alias(f"key_{kind}")) for kind in (WAITING, GAP))
    both = piece.join(gap, "ticket")
    nothing = [F.lit(None).cast("int").alias("part"), F.lit(None).cast("long").alias("turn")]
    placed = both.select(F.lit(PLACED).alias("kind"), F.lit(0).alias("size"), F.col(f"key_{WAITING}").alias("key"),
                         F.col(f"key_{GAP}").alias("sequence"), (capacity - F.col(f"size_{GAP}")).alias("offset"), *nothing)
    rest = F.col(f"size_{GAP}") - F.col(f"size_{WAITING}")
    rests = both.filter(rest > 0).select(F.lit(GAP).alias("kind"), rest.alias("size"), F.col(f"key_{GAP}").alias("key"),
                                         F.lit(0).cast("long").alias("sequence"), F.lit(0).alias("offset"), *nothing)
    return dealt.filter("ticket is null").select(*swept.columns).unionAll(placed).unionAll(rests)


def pack_pieces(pieces: DataFrame, size_column: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to all pieces: each sequence has at most `capacity` tokens, without gaps.

    Pieces as large as a sequence, and those without a size above 0, have one of their own. Columns
    named sequence_id or offset are replaced. An empty table gives an empty result.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    held = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = scratch.save(pieces.select(F.monotonically_increasing_id().alias("key"), F.col(size_column).cast("int")
                                      .alias("size"), F.struct(*held).alias("row")), "rows")
    shared = F.coalesce(F.col("size").between(1, capacity - 1), F.lit(False))
    state = rows.filter(shared).select(F.lit(WAITING).alias("kind"), "size", "key")
    placed = rows.filter(~shared).select("key", F.col("key").alias("sequence"), F.lit(0).alias("offset"))
    turn, opens = 0, capacity // 2 + 1
    while True:
        swept = scratch.save(_sweep_ranges(state, capacity, opens), f"swept-{turn}")
        left = swept.filter("turn is not null").groupBy("part").agg(
            *(F.count(F.when(F.col("kind") == kind, 1)) for kind in (WAITING, GAP))).orderBy("part").collect()
        runs = match_ranges([tuple(row) for row in left])
        after = scratch.save(_match_leftovers(swept, runs, capacity), f"after-{turn}") if runs else swept
        placed = placed.unionAll(after.filter(F.col("kind") == PLACED).select("key", "sequence", "offset"))
        largest, smallest, widest = after.agg(*(f(F.when(F.col("kind") == kind, F.col("size"))) for f, kind in (
            (F.max, WAITING), (F.min, WAITING), (F.max, GAP)))).first()
        if largest is None:
            break
        # Gaps come first; only pieces that no gap can hold start sequences, the larger half of them before others.
        opens = max((widest or 0) + 1, largest // 2 + 1)
        state = after.filter((F.col("kind") == WAITING) | (F.col("kind") == GAP) & (F.col("size") >= smallest))
        turn += 1
    return rows.join(placed, "key").select("row.*", F.col("sequence").alias("sequence_id"),
                                           F.col("offset").cast("long").alias("offset"))


def read_vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1,024 tokens."""
    pieces = cut_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary())
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
