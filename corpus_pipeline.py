"""From raw documents to token ids: the stages that a text corpus goes through before training.

Each stage takes the documents that the stage before it kept. Between stages the documents are
written as Parquet, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import decontaminate, near_copies, personal, pieces, quality
from panelkit.llm.scratch import Scratch

#: Keys up to this number are sent to all tasks, so that the texts needn't be shuffled.
BROADCAST_KEYS = 1_000_000


def with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their own in each row, and the name of its column.

    A doc_id may be missing or stand in several rows, so the stages decide and remove by this key. It is
    the row's place in its file. Documents that don't come straight from files are written first.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    try:
        return docs.withColumn(key, F.xxhash64("_metadata.file_path") + F.col("_metadata.row_index")), key
    except AnalysisException:
        return with_keys(Scratch(docs.sparkSession, "documents").save(docs, "rows"))


def without(docs: DataFrame, key: str, rows: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents whose key isn't in `rows`; drops the tables of `scratch`, on which `rows` may rest."""
    keys = Scratch(docs.sparkSession, "left-out").save(rows.select(key).distinct(), "keys")
    scratch.drop(*scratch.made)
    return docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, key, "left_anti").drop(key)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    (docs, key), scratch = with_keys(docs), Scratch(spark, "quality")
    return without(docs, key, quality.judge_quality(docs, key, scratch=scratch).filter("not kept"), scratch)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near copies the document with the smallest doc_id, one without only if none has any.

    Rows with the same doc_id but different texts are different documents. Null texts and texts without a
    word have no copies and stay.
    """
    (docs, key), scratch = with_keys(docs), Scratch(spark, "near-copies")
    classes = near_copies.join_near_copies(docs, key, scratch=scratch).select(key, "class_id")
    classes = scratch.save(classes, "of-rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]
    several = classes.groupBy("class_id").agg(F.count("*").alias("n")).filter("n > 1").select("class_id")
    classes = scratch.save(classes.join(several, "class_id"), "of-copies")
    kept = classes.join(docs.select(key, "doc_id"), key).groupBy("class_id").agg(first.alias(key))
    return without(docs, key, classes.join(kept.select(key), key, "left_anti"), scratch)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark. Null and empty texts hold none."""
    docs, key = with_keys(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.benchmark_overlaps(docs, benchmark, id_column=key)
    return without(docs, key, found, Scratch(spark, "decontamination"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; n_chars, if there is one, follows the new text."""
    masked = personal.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their count and digests. A null text has no ids."""
    return pieces.encode_pieces(docs, pieces.read_model())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in a row over the documents in `sf_dir`."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{k}")
        scratch.drop(f"stage-{k - 1}")
    return docs
