"""Scoring of texts with a hashed maximum-entropy language model.

A word's probability is that of its class in its context, times that of the word within its
class. The class comes from a softmax whose weights belong to hashed features of the context: runs
of the classes before, and the same with one left out. Within a class, words have no context
features; the maximum-entropy solution is then the share of their counts, which is used directly.
Frequent words are classes of their own and others share one by their ending, so a word never
seen has a class too.

All training texts are counted: words, and classes by the three classes before them. As contexts
repeat, gradient steps need only run over the distinct ones with their counts. Each task trains
on its part of them, and the results are averaged, weighted by how often each feature was seen.
Only frequent words, of bounded number, are sent to the tasks; others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from panelkit.llm import text as words_of
from panelkit.llm.scratch import Scratch

#: Classes: the end of a text, frequent words, frequent endings, and the other endings by hash.
CLASSES, OWN_WORDS, OWN_ENDINGS = 64, 24, 24
#: The class that stands before a text's first token.
START = CLASSES - 1
CONTEXTS = CLASSES ** 3
#: Rows of the weight table, contexts per gradient step, steps over all contexts between exchanges
#: of weights, exchanges, tasks that train, and words sent to all tasks.
ROWS, STEP_CONTEXTS, EPOCHS, ROUNDS, TRAINERS, FREQUENT = 1 << 14, 512, 4, 3, 8, 1 << 17
#: Pull of the weights towards zero, which keeps contexts seen a few times from fitting too closely.
PRIOR = 1.0
#: Rows of the weight table that travel together when it is averaged.
SLICE = 256
END = np.uint64(0xE0F0E0F0E0F0E0F0)
END_ENDING = 1 << 16


@dataclass
class Tokens:
    """The tokens of a block of texts, each text followed by one end token."""

    word: np.ndarray
    ending: np.ndarray
    text: np.ndarray
    place: np.ndarray


def read_tokens(column: pa.Array) -> Iterator[tuple[int, int, Tokens]]:
    """(first row, last row, tokens) of each block of texts; capital letters A-Z become small."""
    for first, last, data, offsets in words_of.blocks(column):
        data = words_of.LOWER[data]
        starts, ends, bounds = words_of.find_words(data, offsets)
        count = np.diff(bounds)
        text = np.repeat(np.arange(len(count)), count + 1)
        place = np.arange(len(text)) - np.repeat(bounds[:-1] + np.arange(len(count)), count + 1)
        is_end = place == count[text]
        word, ending = np.full(len(text), END), np.full(len(text), END_ENDING, np.int32)
        word[~is_end] = words_of.hash_words(data, starts, ends)
        ending[~is_end] = data[ends - 1] + 256 * np.where(ends - starts > 1, data[ends - 2], 0).astype(np.int32)
        yield first, last, Tokens(word, ending, text, place)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n): the hash of every distinct token, its ending and its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, endings = [], []

        def counted() -> pa.RecordBatch:
            word, at, n = np.unique(np.concatenate(words), return_index=True, return_counts=True)
            ending = np.concatenate(endings)[at]
            words.clear()
            endings.clear()
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending), pa.array(n)],
                                              names=["word", "ending", "n"])

        for batch in batches:
            for _, _, tokens in read_tokens(batch.column(0)):
                words.append(tokens.word)
                endings.append(tokens.ending)
                if sum(map(len, words)) > 1_000_000:
                    yield counted()
        if words:
            yield counted()

    found = texts.select("text").mapInArrow(run, "word long, ending int, n long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


class ClassModel:
    """Classes of words and the weights that predict them."""

    def __init__(self, endings: list[tuple[int, int, int]], words: list[tuple[int, int, int]]) -> None:
        """`endings` has each ending with the number of its tokens and of its distinct words,
        `words` the most frequent words, each with its ending and count."""
        self.own = np.array([w[0] for w in words if w[1] != END_ENDING][:OWN_WORDS], np.int64).view(np.uint64)
        self.own_class = np.full(1 << 16, 0, np.uint8)
        self.own_class[self.own >> 48] = np.arange(len(self.own)) + 1
        rest = {ending: [tokens, distinct] for ending, tokens, distinct in endings}
        # Each class keeps half a count for words that training didn't see.
        self.mass = np.full(CLASSES, 0.5)
        for word, ending, n in words:
            k = self.own_class[np.uint64(word % (1 << 64)) >> np.uint64(48)]
            if k and self.own[k - 1] == np.uint64(word % (1 << 64)):
                self.mass[k] += n + 0.5
                rest[ending] = [rest[ending][0] - n, rest[ending][1] - 1]
        first = 1 + OWN_WORDS + OWN_ENDINGS
        self.class_of = (first + words_of.mix64(np.arange(END_ENDING + 1, dtype=np.uint64))
                         % np.uint64(START - first)).astype(np.uint8)
        often = sorted((-tokens, ending) for ending, (tokens, _) in rest.items() if ending != END_ENDING)
        for k, (_, ending) in enumerate(often[:OWN_ENDINGS]):
            self.class_of[ending] = 1 + OWN_WORDS + k
        self.class_of[END_ENDING] = 0
        for ending, (tokens, distinct) in rest.items():
            self.mass[self.class_of[ending]] += tokens + 0.5 * distinct
        self.weights = np.zeros((ROWS, CLASSES), np.float32)

    @cached_property
    def shares(self) -> ContextShares:
        """Kept with the trained model, so all tasks of a Python worker use the same table."""
        return ContextShares(self)

    def contexts(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class, and the three classes before it as one number."""
        own = self.own_class[tokens.word >> 48]
        classes = self.class_of[tokens.ending]
        if len(self.own):
            is_own = (own > 0) & (self.own[own.astype(np.int16) - 1] == tokens.word)
            classes = np.where(is_own, own, classes)
        context = np.zeros(len(classes), np.int32)
        for steps in (1, 2, 3):
            shifted = np.full(len(classes), START, np.uint8)
            shifted[steps:] = classes[:-steps]
            shifted[tokens.place < steps] = START
            context = context * CLASSES + shifted
        return classes, context

    @staticmethod
    def features(context: np.ndarray) -> np.ndarray:
        """Weight rows of contexts, one line per feature."""
        one, two, three = context // CLASSES ** 2, context // CLASSES % CLASSES, context % CLASSES
        found = [one, two, one * CLASSES + two, one * CLASSES + three, context]
        rows = [words_of.mix64(values.astype(np.uint64) * np.uint64(8) + np.uint64(k + 1)) % np.uint64(ROWS - 1)
                for k, values in enumerate(found)]
        return np.stack([np.zeros(len(context), np.int64), *(r.astype(np.int64) + 1 for r in rows)])

    def log_shares(self, rows: np.ndarray) -> np.ndarray:
        """Natural logarithm of each class's probability in each context."""
        logits = self.weights[rows[0]]
        for line in rows[1:]:
            logits += self.weights[line]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def train(self, context: np.ndarray, classes: np.ndarray, n: np.ndarray, epochs: int = EPOCHS,
              rate: float = 0.5) -> np.ndarray:
        """Gradient steps over counted contexts, scaled by each weight's past gradients.

        Returns how often each weight row was seen.
        """
        distinct, at = np.unique(context, return_inverse=True)
        order = np.argsort(words_of.mix64(distinct.astype(np.uint64)))
        place = np.argsort(order)[at]
        by_place = np.argsort(place, kind="stable")
        place, classes, n = place[by_place], classes[by_place], n[by_place].astype(np.float32)
        rows = self.features(distinct[order])
        squares, seen = np.full_like(self.weights, 1e-3), np.zeros(ROWS, np.float32)
        for epoch in range(epochs):
            for first in range(0, len(distinct), STEP_CONTEXTS):
                part = rows[:, first:first + STEP_CONTEXTS]
                a, b = np.searchsorted(place, [first, first + STEP_CONTEXTS])
                target = np.zeros((part.shape[1], CLASSES), np.float32)
                np.add.at(target, (place[a:b] - first, classes[a:b]), n[a:b])
                total = target.sum(axis=1)
                error = np.exp(self.log_shares(part)) * total[:, None] - target
                for line in part:
                    by_row = np.argsort(line, kind="stable")
                    used, start = np.unique(line[by_row], return_index=True)
                    slope = np.add.reduceat(error[by_row], start, axis=0) + PRIOR * self.weights[used]
                    squares[used] += slope * slope
                    self.weights[used] -= rate * slope / np.sqrt(squares[used])
                    if not epoch:
                        seen[used] += np.add.reduceat(total[by_row], start)
        return seen


def count_contexts(model: ClassModel, texts: DataFrame) -> DataFrame:
    """(context, class, n): how often each class follows each three classes."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found // CLASSES), pa.array(found % CLASSES), pa.array(n)],
                                              names=["context", "class", "n"])

        for batch in batches:
            for _, _, tokens in read_tokens(batch.column(0)):
                classes, context = shared.value.contexts(tokens)
                held.append(context * CLASSES + classes)
                if sum(map(len, held)) > 2_000_000:
                    yield counted()
        if held:
            yield counted()

    return texts.select("text").mapInArrow(run, "context int, class int, n long") \
        .groupBy("context", "class").agg(F.sum("n").alias("n"))


def train_weights(model: ClassModel, counts: DataFrame, rounds: int = ROUNDS) -> None:
    """Train on counted contexts, of which there are at most CONTEXTS, in a fixed number of tasks."""
    width = CLASSES + 1
    parts = counts.repartition(TRAINERS, "context")
    for _ in range(rounds):
        shared = counts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches, pa.schema(
                [("context", pa.int32()), ("class", pa.int32()), ("n", pa.int64())]))
            own, start = shared.value, shared.value.weights
            own.weights = start.copy()
            seen = own.train(*(table[name].to_numpy() for name in table.column_names))
            out = np.column_stack([(own.weights - start) * seen[:, None], seen]).astype(np.float32)
            own.weights = start
            slices = [out[k:k + SLICE].tobytes() for k in range(0, ROWS, SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array(slices, pa.binary())],
                                             names=["slice", "change"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in words_of.sorted_groups(batches, ["slice"]):
                total = np.zeros(SLICE * width)
                for change in table["change"]:
                    total += np.frombuffer(change.as_py(), np.float32)
                yield pa.RecordBatch.from_arrays([table["slice"].combine_chunks()[:1],
                                                  pa.array([total.tobytes()], pa.binary())], names=["slice", "change"])

        changes = parts.mapInArrow(run, "slice int, change binary")
        total = changes.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, changes.schema)
        for k, change in total.collect():
            change = np.frombuffer(change, np.float64).reshape(SLICE, width)
            model.weights[k * SLICE:(k + 1) * SLICE] += (
                change[:, :-1] / np.maximum(change[:, -1:], 1)).astype(np.float32)


class ContextShares:
    """Log10 probabilities of all classes by context, worked out when a context is first met."""

    def __init__(self, model: ClassModel) -> None:
        self.model, self.known = model, np.zeros(CONTEXTS, bool)
        self.shares = np.empty((CONTEXTS, CLASSES), np.float32)

    def __call__(self, context: np.ndarray, classes: np.ndarray) -> np.ndarray:
        new = np.unique(context[~self.known[context]])
        for first in range(0, len(new), 4096):
            part = new[first:first + 4096]
            self.shares[part] = self.model.log_shares(self.model.features(part)) / np.float32(np.log(10))
        self.known[new] = True
        return self.shares[context, classes].astype(np.float64)


def _frequent(words: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes and counts of all words above a count, at most `most` of them; that count."""
    level = F.floor(8 * F.log2("n"))
    counts = sorted(((r[0], r[1]) for r in words.groupBy(level.alias("level")).count().collect()), reverse=True)
    total, least = 0, None
    for value, count in counts:
        total += count
        if total > most:
            break
        least = value
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), 1 << 62
    rows = words.filter(level >= least).select("word", "n").toArrow()
    word, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(word)
    return word[order], n[order], least


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                frequent: int = FREQUENT) -> DataFrame:
    """Train on the rows where `training` is true, and score every row.

    Returns the id column, training, n_tokens, n_known (tokens that training has seen),
    train_tokens, base_score and score: log10 probabilities of the whole text by single words,
    and by the model. A null text counts as empty and has one token, its end. Words are told
    apart by 64-bit hashes. Repeated rows are scored, and trained on, one by one.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "entropy")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), training.alias("training"))
    train = source.filter("training")
    words = scratch.save(count_words(train), "words")
    endings = [tuple(r) for r in words.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()]
    train_tokens, distinct = sum(r[1] for r in endings), sum(r[2] for r in endings)
    most = words.orderBy(F.desc("n"), "word").limit(OWN_WORDS + 1).select("word", "ending", "n").collect()
    model = ClassModel(endings, [tuple(r) for r in most])
    train_weights(model, scratch.save(count_contexts(model, train), "contexts"))
    known, known_n, least = _frequent(words, frequent)
    shared = spark.sparkContext.broadcast((model, known, np.log10(known_n + 0.5)))
    schema = source.select("id", "training").schema.add("n_tokens", "long").add("n_frequent", "long") \
        .add("counts", "double").add("classes", "double").add("rare", ArrayType(LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, log_n = shared.value
        log_mass, shares = np.log10(model.mass), model.shares
        for batch in batches:
            for first, last, tokens in read_tokens(batch.column(1)):
                classes, context = model.contexts(tokens)
                share = shares(context, classes)
                at = np.minimum(np.searchsorted(known, tokens.word), max(len(known) - 1, 0))
                is_known = known[at] == tokens.word if len(known) else np.zeros(len(at), bool)
                n = last - first
                counts = np.bincount(tokens.text[is_known], log_n[at[is_known]], n).astype(np.float64)
                rare = tokens.word[~is_known].view(np.int64)
                bounds = np.searchsorted(tokens.text[~is_known], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), batch.column(2).slice(first, n),
                     pa.array(np.bincount(tokens.text, minlength=n)),
                     pa.array(np.bincount(tokens.text[is_known], minlength=n)), pa.array(counts),
                     pa.array(np.bincount(tokens.text, share - log_mass[classes], n)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(rare))], names=schema.names)

    scored = scratch.save(source.select("id", "text", "training").mapInArrow(run, schema)
                          .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare_words = words.filter(F.floor(8 * F.log2("n")) < least).select("word", "n")
    found = scored.select("row", F.explode("rare").alias("word")).join(rare_words, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts"))
    counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    return scored.drop("rare").join(found, "row", "left").select(
        F.col("id").alias(id_column), "training", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (counts - F.col("n_tokens") * float(np.log10(train_tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        (counts + F.col("classes")).alias("score"))


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that never saw a fifth of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(docs, ~held_out).select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                                               "train_tokens", "base_score", "score")
