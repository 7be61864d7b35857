"""Phrases whose words keep company: frequent word runs, found by Toivonen's method, and their scores.

A sample of the texts proposes phrases that may be frequent. A full pass then counts the proposed
phrases and their negative border: every phrase that wasn't proposed though its shorter parts were.
A frequent phrase of the border that can grow further calls for another pass over what it makes
possible, until no such phrase is left. So the sample decides how much is counted, and never what
is found.

The passes count 64-bit hashes. A last pass counts the phrases that reached the threshold by their
text, so that two phrases with one hash can't add up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm import text as words_of
from panelkit.llm.scratch import Scratch

WORDS, LEAST, TOP, ABSORBED_PERCENT = 4, 30, 2000, 80
#: The share of texts in the sample, and occurrences there that make a phrase a proposal.
SHARE, SAMPLE_LEAST = 0.125, 2
#: Proposals are sent to all tasks as a table of this many bits at most. The fuller it gets, the
#: more phrases are counted in vain.
MOST_BITS = 1 << 28
#: Hashes that a task gathers before it counts them.
GATHERED = 1 << 21
#: Bytes of text for each range of hashes, whose counts a task adds up at once.
PART_BYTES = 8_000_000
#: Parts of a language whose phrases are ranked on their own before the best of all are.
LANGUAGE_PARTS = 64
#: Blocks of about a megabyte of text whose phrases are added up before they are spelt, and phrases
#: found in them that end this earlier: the more texts there are, the more of their phrases are frequent.
SPELT_BLOCKS, SPELT_PHRASES = 12, 1 << 19

#: Bytes that end a piece of text (.,;:!? and line ends), and all bytes between words.
ENDS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
GAPS = ENDS | np.isin(np.arange(256), [9, 32])

Hashes = list[np.ndarray]
Wanted = Callable[[Hashes, list[np.ndarray]], list[np.ndarray]]


def phrase_hashes(words: np.ndarray, pieces: np.ndarray, most: int) -> tuple[Hashes, list[np.ndarray]]:
    """For 1 to `most` words: the hash of the phrase at each word, and whether it lies within a piece."""
    hashes, whole = [words], [np.ones(len(words), bool)]
    for n in range(1, most):
        longer, fits = np.zeros(len(words), np.uint64), np.zeros(len(words), bool)
        if n < len(words):
            longer[:-n] = hashes[-1][:-n] * np.uint64(words_of.STEP) + words[n:]
            fits[:-n] = pieces[:-n] == pieces[n:]
        hashes.append(longer)
        whole.append(fits)
    return hashes, whole


def _phrases(batch: pa.RecordBatch, most: int) -> Iterator[tuple]:
    """Bytes, word positions, rows and phrase hashes of each block of texts; batch: text, language's hash."""
    languages = batch.column(1).to_numpy().view(np.uint64)
    for first, _, data, offsets in words_of.blocks(batch.column(0)):
        data = words_of.LOWER[data]
        starts, ends, bounds = words_of.find_words(data, offsets, GAPS)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        pieces = np.cumsum(ENDS[data])[starts] + row if len(starts) else row
        words = words_of.hash_words(data, starts, ends) ^ languages[first + row]
        yield data, starts, ends, first + row, *phrase_hashes(words, pieces, most)


def _held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for hashes whose bit is set."""
    place = hashes & np.uint64(len(table) * 8 - 1)
    return table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _bits(hashes: DataFrame, most_bits: int) -> np.ndarray:
    """A table with a bit set for each hash in column h."""
    bits = min(most_bits, 1 << max(15, (16 * hashes.count()).bit_length()))
    place = F.col("h").bitwiseAND(bits - 1) + 1  # the bitmap functions count from 1
    rows = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(bits // 8, np.uint8)
    for part, held in rows.toLocalIterator():
        table[(part - 1) * 4096:part * 4096] = np.frombuffer(held, np.uint8)
    return table


def _count(texts: DataFrame, most: int, wanted: Wanted, least: int, parts: int) -> DataFrame:
    """(h, size, n): occurrences of the wanted phrases of up to `most` words that have at least `least`.

    Tasks send their counts in packets, one for each size and range of hashes, since most phrases are
    rare and a row for each would cost far more than finding them. `parts` is the number of ranges.
    """
    starts = np.array([k * (1 << 64) // parts for k in range(parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[list[np.ndarray]] = [[] for _ in range(most)]

        def packets() -> Iterator[pa.RecordBatch]:
            for size, some in enumerate(gathered, 1):
                found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *some]), return_counts=True)
                some.clear()
                cuts = [*np.searchsorted(found, starts).tolist(), len(found)]
                held = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _, _ in held], pa.int32()), pa.array([size] * len(held), pa.int32()),
                     pa.array([found[a:b].tobytes() for _, a, b in held], pa.binary()),
                     pa.array([n[a:b].astype(np.uint32).tobytes() for _, a, b in held], pa.binary())],
                    names=["part", "size", "hashes", "counts"])

        held = 0
        for batch in batches:
            for *_, hashes, whole in _phrases(batch, most):
                for some, h, keep in zip(gathered, hashes, wanted(hashes, whole), strict=True):
                    some.append(h[keep])
                    held += len(some[-1])
                if held > GATHERED:
                    yield from packets()
                    held = 0
        yield from packets()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in words_of.sorted_groups(batches, ["part", "size"]):
            h, n = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
                    for name, kind in (("hashes", np.uint64), ("counts", np.uint32)))
            order = np.argsort(h, kind="stable")
            h = h[order]
            first = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
            total = np.add.reduceat(n[order].astype(np.int64), first)
            often = total >= least
            h, total = h[first[often]].view(np.int64), total[often]
            yield pa.RecordBatch.from_arrays(
                [pa.array(h), pa.array(np.full(len(h), table["size"][0].as_py(), np.int32)), pa.array(total)],
                names=["h", "size", "n"])

    sent = texts.mapInArrow(run, "part int, size int, hashes binary, counts binary")
    # A task gets one range, however large the input is.
    return sent.repartitionById(parts, "part").sortWithinPartitions("part", "size").mapInArrow(
        add, "h long, size int, n long")


def _grown(tables: list[np.ndarray]) -> Wanted:
    """Wants phrases with proposed parts, other than those that the earlier tables made possible."""
    def wanted(hashes: Hashes, whole: list[np.ndarray]) -> list[np.ndarray]:
        keep = [whole[0] if len(tables) == 1 else np.zeros(len(whole[0]), bool)]
        for h, fits in zip(hashes[:-1], whole[1:], strict=True):
            before, now = (np.any([np.zeros(len(h), bool), *(_held(t, h) for t in some)], axis=0)
                           for some in (tables[:-1], tables))
            both = [np.append(x[:-1] & x[1:], False)[:len(x)] for x in (before, now)]
            keep.append(fits & both[1] & ~both[0])
        return keep

    return wanted


def _spell(texts: DataFrame, most: int, table: np.ndarray) -> DataFrame:
    """(language, phrase, size, n) of the phrases whose hashes are in the table; size 0 counts all words."""
    def counted(languages: pa.Array, blocks: list[tuple], found: list[np.ndarray]) -> pa.RecordBatch:
        """Add up the counts of several blocks, so that each phrase is spelt once."""
        found = np.concatenate(found, axis=1)
        _, first, member = np.unique(found[0], return_index=True, return_inverse=True)
        n = np.zeros(len(first), np.int64)
        np.add.at(n, member, found[5])
        _, block, at, size, row, _ = found[:, first]
        phrases = []
        for k, a, words in zip(block.tolist(), at.tolist(), size.tolist(), strict=True):
            held, starts, ends = blocks[k]
            phrases.append(b" ".join([held[starts[j]:ends[j]] for j in range(a, a + words)]).decode())
        return pa.RecordBatch.from_arrays([languages.take(pa.array(row)), pa.array(phrases, pa.string()),
                                           pa.array(size.astype(np.int32)), pa.array(n)],
                                          names=["language", "phrase", "size", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, found, codes, held = [], [], batch.column(1).to_numpy(), 0
            for data, starts, ends, row, hashes, whole in _phrases(batch, most):
                for size, (h, fits) in enumerate(zip(hashes, whole, strict=True), 1):
                    places = np.flatnonzero(fits & _held(table, h))
                    h, first, n = np.unique(h[places], return_index=True, return_counts=True)
                    at, same = places[first], np.ones(len(h), np.int64)
                    found.append(np.stack([h.view(np.int64), same * len(blocks), at, same * size, row[at], n]))
                # All words of a language count as a phrase without words.
                h, first, n = np.unique(codes[row], return_index=True, return_counts=True)
                none = np.zeros(len(h), np.int64)
                found.append(np.stack([h, none, none, none, row[first], n]))
                blocks.append((data.tobytes(), starts.astype(np.int32), ends.astype(np.int32)))
                held += sum(some.shape[1] for some in found[-most - 1:])
                if len(blocks) == SPELT_BLOCKS or held > SPELT_PHRASES:
                    yield counted(batch.column(2), blocks, found)
                    blocks, found, held = [], [], 0
            if found:
                yield counted(batch.column(2), blocks, found)

    return texts.mapInArrow(run, "language string, phrase string, size int, n long") \
        .groupBy("language", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, text_column: str = "text", language_column: str = "lang", most_words: int = WORDS,
                     least: int = LEAST, share: float = SHARE, sample_least: int = SAMPLE_LEAST,
                     most_bits: int = MOST_BITS) -> DataFrame:
    """(language, phrase, size, n): all runs of up to `most_words` words that occur `least` times in a language.

    Letters A-Z count as a-z. Phrases lie within pieces of text between `.,;:!?` and line ends, and
    their words are joined by single spaces. All occurrences count, overlapping ones and those in
    repeated rows too. The row of size 0 has the number of all words. Null texts are empty, a null
    language is `und`, and an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    language = F.coalesce(F.col(language_column), F.lit("und"))
    texts = docs.select(F.col(text_column).alias("text"), F.xxhash64(language).alias("code"), language.alias("language"))
    coded = texts.select("text", "code")
    parts = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)
    proposed = _count(coded.sample(share, seed=1), most_words - 1, lambda hashes, whole: whole, sample_least, parts)
    tables = [_bits(scratch.save(proposed.select("h"), "proposed"), most_bits)]
    frequent = None
    while True:
        name = f"counted-{len(tables)}"
        counted = scratch.save(_count(coded, most_words, _grown(tables), least, parts), name)
        frequent = counted if frequent is None else frequent.unionAll(counted)
        growing = scratch.save(_unproposed(counted.filter(F.col("size") < most_words), tables), f"border-{len(tables)}")
        if growing.isEmpty():
            break
        tables.append(_bits(growing, most_bits))
    found = _spell(texts, most_words, _bits(frequent.select("h"), most_bits))
    return found.filter((F.col("n") >= least) | (F.col("size") == 0))


def _unproposed(counted: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """Hashes of counted phrases that no table has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = batch.column(0).to_numpy().view(np.uint64)
            new = ~np.any([_held(table, h) for table in tables], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(h[new].view(np.int64))], names=["h"])

    return counted.select("h").mapInArrow(run, "h long")


def score_phrases(frequent: DataFrame, top: int = TOP, absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The best phrases of two or more words of each language, from `frequent_phrases`.

    A phrase is cut in two where this gives the lowest score: 2,000,000 times its count over the sum
    of its parts' counts, rounded down. Phrases that mostly occur inside a longer one are left out.
    Columns: language, rank, phrase, size, a, l, r (counts of the phrase and its parts), n (all
    words of the language), score.
    """
    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    phrases = frequent.filter("size > 1").withColumn("words", F.split("phrase", " "))
    counts = frequent.filter("size > 0").select("language", F.col("phrase").alias("part"), F.col("n").alias("of_part"))
    cuts = phrases.select("language", "phrase", "size", "n", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
                          .alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.withColumnsRenamed({"part": side, "of_part": count}), ["language", side])
    score = F.expr("(2000000 * cast(n as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("language", "phrase", "size", F.col("n").alias("a")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase inside a much longer one lies inside one of one more word as well, which is as frequent.
    inside = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase")
    longer = phrases.select("language", inside, "n").groupBy("language", "phrase").agg(F.max("n").alias("longest"))
    absorbed = F.expr(f"100 * cast(longest as decimal(20, 0)) >= {absorbed_percent} * cast(a as decimal(20, 0))")
    kept = scored.join(longer, ["language", "phrase"], "left").filter(~F.coalesce(absorbed, F.lit(False)))
    # A large language is ranked in parts first, so that its last task gets a bounded number of phrases.
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(LANGUAGE_PARTS)))
    for group in (["language", "part"], ["language"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    words = frequent.filter("size = 0").select("language", "n")
    return best.join(F.broadcast(words) if words.count() <= 100_000 else words, "language").select(
        "language", "rank", "phrase", "size", "a", "cut.l", "cut.r", "n", "cut.score")


def common_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-scored phrases of two to four words in each language of the documents."""
    found = Scratch(spark, "common-phrases").save(
        frequent_phrases(spark.read.parquet(f"{data_dir}/documents.parquet")), "frequent")
    return score_phrases(found).select(F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
