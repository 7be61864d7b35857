"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window of bytes; of each filter the strongest response
counts, and a softmax layer turns these into language probabilities. The network is trained in
NumPy on labelled texts and applied to all windows of a text, whose probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm import text as words_of

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Texts per language that the network is fitted on, and characters of each.
TEXTS_PER_LANGUAGE, TRAINING_CHARS = 400, 1024


def byte_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into windows, the last one of each padded with zeros; and the text of each.

    Capital letters become small, those of the Latin-1 range included.
    """
    data = words_of.LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    data[after] += 32
    count = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(count)), count)
    start = offsets[:-1][text] + (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.uint8(0))
    return np.where(at < offsets[1:][text][:, None], padded[np.minimum(at, len(data))], 0).astype(np.uint8), text


class ByteNetwork:
    """The network: for each filter width and place in it one weight per byte value and filter."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [(random.standard_normal((width, 256, FILTERS)) * 0.3).astype(np.float32) for width in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = np.zeros((len(self.bias) + 1, len(languages)), np.float32)

    def strongest(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest response in each window and, if asked for, where it is."""
        best, where = [], []
        for filters in self.filters:
            span = windows.shape[1] - len(filters) + 1
            total = filters[0][windows[:, :span]]
            for k in range(1, len(filters)):
                total += filters[k][windows[:, k:k + span]]
            best.append(total.max(axis=1))
            where.append(total.argmax(axis=1) if places else best[-1])
        return np.concatenate(best, axis=1), np.concatenate(where, axis=1) if places else None

    def probabilities(self, strongest: np.ndarray) -> np.ndarray:
        hidden = np.maximum(strongest + self.bias, 0)
        logits = hidden @ self.out[:-1] + self.out[-1]
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64,
            rate: float = 0.01, seed: int = 11) -> None:
        """Fit by stochastic gradient steps with a scale per weight; languages weigh equally."""
        random = np.random.default_rng(seed)
        parts = [*self.filters, self.bias, self.out]
        scale = [np.full_like(part, 1e-6) for part in parts]
        counts = np.bincount(labels, minlength=len(self.languages))
        weight = (len(labels) / len(self.languages) / np.maximum(counts, 1)).astype(np.float32)
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for chosen in np.split(order, range(batch, len(order), batch)):
                strongest, where = self.strongest(windows[chosen], places=True)
                error = self.probabilities(strongest)
                error[np.arange(len(chosen)), labels[chosen]] -= 1
                error *= weight[labels[chosen]][:, None] / len(chosen)
                hidden = np.maximum(strongest + self.bias, 0)
                back = (error @ self.out[:-1].T) * (hidden > 0)
                steps = []
                for k, filters in enumerate(self.filters):
                    mine = slice(k * FILTERS, (k + 1) * FILTERS)
                    step = np.zeros_like(filters)
                    for place in range(len(filters)):
                        byte = np.take_along_axis(windows[chosen], where[:, mine] + place, axis=1)
                        np.add.at(step[place], (byte, np.arange(FILTERS)), back[:, mine])
                    steps.append(step)
                steps += [back.sum(axis=0), np.vstack([hidden.T @ error, error.sum(axis=0)])]
                for part, total, step in zip(parts, scale, steps, strict=True):
                    total *= 0.99
                    total += 0.01 * step * step
                    part -= rate * step / np.sqrt(total + 1e-8)

    def classify(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities of each text over its windows; zeros for an empty text."""
        windows, text = byte_windows(data, offsets)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for first in range(0, len(windows), 128):
            part = slice(first, first + 128)
            np.add.at(total, text[part], self.probabilities(self.strongest(windows[part])[0]))
        return total / np.maximum(np.bincount(text, minlength=len(total)), 1)[:, None]


def train_language_network(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                           texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork:
    """Fit a network on a bounded sample: the first characters of so many texts per language.

    The sample is chosen by a hash of the text, so it doesn't depend on the order of rows. Rows
    without text or language are left out.
    """
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")) \
        .filter("language is not null and text rlike '\\\\p{L}'") \
        .select("language", F.substring("text", 1, TRAINING_CHARS).alias("text"), F.xxhash64("text").alias("order"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy("order", "text")))
    sample = sorted(tuple(r) for r in ranked.filter(F.col("rank") <= texts_per_language)
                    .select("language", "rank", "text").collect())
    languages = sorted({r[0] for r in sample})
    network = ByteNetwork(languages)
    codes = np.array([languages.index(r[0]) for r in sample], np.int64)
    found = []
    for first, _, data, offsets in words_of.blocks(pa.array([r[2] for r in sample], pa.string())):
        windows, text = byte_windows(data, offsets)
        found.append((windows, codes[text + first]))
    if len(languages) > 1:
        network.fit(*(np.concatenate(x) for x in zip(*found, strict=True)))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Return the id column, lang_pred and score, the mean probability of lang_pred.

    A text that is null or has no letter gets "und" and 0, as does every text if the network
    knows no language. The network has a fixed size; texts are read whole and never shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    source = docs.select(F.col(id_column).alias("id"),
                         F.when(F.col(text_column).rlike("\\p{L}"), F.col(text_column)).alias("text"))
    schema = source.select("id").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, "und"])
        for batch in batches:
            for first, last, data, offsets in words_of.blocks(batch.column(1)):
                share = shared.value.classify(data, offsets)
                share = np.column_stack([share, np.zeros(len(share))])
                best = np.where(share.max(axis=1) > 0, share.argmax(axis=1), len(names) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(names[best].tolist(), pa.string()),
                     pa.array(np.minimum(share[np.arange(len(best)), best], 1.0))], names=schema.names)

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network that never saw a fifth of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs, train_language_network(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
