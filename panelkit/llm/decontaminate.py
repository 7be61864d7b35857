"""Texts that hold passages of a benchmark, in their order or not.

Words shared in a row are the seeds of a comparison between a text and a benchmark item. The item
is then tiled greedily: the longest run of words that both have is marked, again and again, until
only runs below the least length are left. The share of the item's words under tiles doesn't
depend on the order of the tiles, so a passage with swapped sentences is found as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import text as words_of

LEAST_WORDS, LEAST_COVERAGE = 5, 0.5
#: Characters of the benchmark that are held in memory at once.
BLOCK_CHARS = 8_000_000


def _window_hashes(total: np.ndarray, taken: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin hashes of the windows without a marked word, and where they start."""
    marked = np.concatenate([[0], np.cumsum(taken)])
    at = np.flatnonzero(marked[length:] == marked[:-length])
    return (total[at + length] - total[at]) * words_of.step_powers(len(total))[1][at], at


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (start in text, start in item, words), longest first, over two arrays of word hashes.

    Of equally long matches the first in the text is marked first, with its first free place in
    the item.
    """
    sides = [(np.concatenate([np.zeros(1, np.uint64), np.cumsum(side * words_of.step_powers(len(side))[0])]),
              np.zeros(len(side), bool)) for side in (text, item)]
    tiles = []
    longest = min(len(text), len(item))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            (a, _), (b, _) = (_window_hashes(*side, middle) for side in sides)
            low, high = (middle, high) if np.isin(b, a).any() else (low, middle - 1)
        longest = low
        if longest < least:
            break
        (a, at_text), (b, at_item) = (_window_hashes(*side, longest) for side in sides)
        places = defaultdict(list)
        for value, start in zip(b.tolist(), at_item.tolist(), strict=True):
            places[value].append(start)
        shared = np.isin(a, b)
        free_from = 0
        for value, start in zip(a[shared].tolist(), at_text[shared].tolist(), strict=True):
            if start < free_from:
                continue
            place = next((p for p in places[value] if not sides[1][1][p:p + longest].any()), None)
            if place is not None:
                sides[0][1][start:start + longest] = True
                sides[1][1][place:place + longest] = True
                tiles.append((start, place, longest))
                free_from = start + longest
    return tiles


class _Items:
    """One block of the benchmark with an index of its seeds."""

    def __init__(self, rows: list[tuple[int, str]], least: int) -> None:
        self.ids, self.least = [r[0] for r in rows], least
        self.words = [words_of.word_hashes(r[1], words_of.PUNCTUATION, words_of.LOWER) for r in rows]
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in self.words])]).astype(np.int64)
        flat = np.concatenate([np.zeros(0, np.uint64), *self.words])
        seeds, owner = words_of.hash_windows(flat, bounds, least)
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(max(1, len(w) - least + 1))
                                                         for w in self.words if len(w))])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner, self.place = seeds[order], owner[order], place[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.seeds >> 42] = True

    def compare(self, data: np.ndarray, offsets: np.ndarray, coverage: float) -> Iterator[tuple]:
        """(text, item id, words covered, words, tiles) of all covered items."""
        starts, ends, bounds = words_of.find_words(data, offsets, words_of.PUNCTUATION)
        hashes = words_of.hash_words(data, starts, ends)
        windows, text = words_of.hash_windows(hashes, bounds, self.least)
        maybe = np.flatnonzero(self.seen[windows >> 42])
        low = np.searchsorted(self.seeds, windows[maybe], "left")
        found = np.searchsorted(self.seeds, windows[maybe], "right") - low
        place = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        pairs = np.unique(np.stack([np.repeat(text[maybe], found), self.owner[place], self.place[place]]), axis=1)
        cuts = np.flatnonzero((np.diff(pairs[:2]) != 0).any(axis=0)) + 1
        for same in np.split(pairs, cuts, axis=1) if pairs.size else []:
            row, item = int(same[0, 0]), int(same[1, 0])
            size = len(self.words[item])
            # The seeds' words are the most that tiles can cover.
            most = np.unique(same[2][:, None] + np.arange(self.least)).size
            if size < self.least or most < coverage * size:
                continue
            tiles = greedy_tiles(hashes[bounds[row]:bounds[row + 1]], self.words[item], self.least)
            covered = sum(t[2] for t in tiles)
            if covered >= coverage * size:
                yield row, self.ids[item], covered, size, len(tiles)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS,
                       coverage: float = LEAST_COVERAGE, id_column: str = "doc_id", text_column: str = "text",
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Pairs of text and benchmark item of which at least `coverage` is found in the text.

    Returns the id column, item_id, covered_words, item_words, coverage and n_tiles. Words are
    compared without case and ASCII punctuation. Null and empty texts match nothing, nor do items
    with fewer than `least_words` words; repeated rows give repeated pairs, repeated items don't.
    The benchmark is a query set: it is sent to the tasks in blocks of about `block_chars`
    characters, each with one pass over the texts, which are never shuffled.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item"), F.col("text").alias("passage")) \
        .filter("passage is not null").distinct()
    chars = items.agg(F.sum(F.length("passage"))).first()[0] or 0
    n_blocks = -(-chars // block_chars) or 1
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = source.select("id").schema.add("item_id", "long").add("covered_words", "long") \
        .add("item_words", "long").add("coverage", "double").add("n_tiles", "long")

    def against(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("passage"), F.lit(n_blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(_Items([tuple(r) for r in rows], least_words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, data, offsets in words_of.blocks(batch.column(1)):
                    found = list(shared.value.compare(words_of.LOWER[data], offsets, coverage))
                    if found:
                        row, item, covered, size, tiles = zip(*found, strict=True)
                        share = np.array(covered) / np.array(size)
                        columns = [batch.column(0).take(pa.array(np.array(row) + first))]
                        columns += [pa.array(x, t) for x, t in zip(
                            (item, covered, size, share, tiles),
                            (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64()), strict=True)]
                        yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return source.mapInArrow(run, schema)

    found = reduce(DataFrame.unionAll, [against(block) for block in range(n_blocks)])
    return found.withColumnRenamed("id", id_column)


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the item."""
    return benchmark_overlaps(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
