import random

import pytest

import corpus_pipeline

from .conftest import SCHEMA


def test_stages_tell_rows_without_or_with_equal_ids_apart(spark, tmp_path):
    """Made-up texts; the stages must neither lose nor spare rows because of their ids."""
    draw = random.Random(8)
    good = [" ".join(f"w{draw.randint(0, 10**6)}" for _ in range(60)) for _ in range(7)]
    passage = " ".join(f"q{k}" for k in range(40))
    rows = [(None, good[0]), (None, good[1]), (7, good[2]), (7, good[3]), (7, good[3]), (9, good[4]), (8, good[4]),
            (None, good[4]), (None, good[5]), (None, good[5]), (None, "too short"), (None, f"{good[6]} {passage}")]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t), "x", 1, None) for k, t in rows], SCHEMA)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    kept = [(None, good[0]), (None, good[1]), (7, good[2]), (7, good[3]), (8, good[4]), (None, good[5])]
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted((k or 0, t) for k, t in kept)


@pytest.mark.parametrize("from_files", [True, False])
def test_a_column_named_like_the_key_stays_as_it_is(spark, tmp_path, from_files):
    """Made-up texts; all rows hold the same value in the clashing column."""
    draw = random.Random(9)
    good = [" ".join(f"w{draw.randint(0, 10**6)}" for _ in range(60)) for _ in range(3)]
    docs = spark.createDataFrame([(k, t, "en", "web", 5) for k, t in enumerate([*good, "too short"])],
                                 "doc_id long, text string, lang string, source string, row_key long")
    if from_files:
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.apply_quality_rules(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == [(k, t, "en", "web", 5) for k, t in enumerate(good)]


def test_all_stages(spark, tmp_path):
    """Made-up texts and addresses; personal data is masked before the text is encoded."""
    draw = random.Random(10)
    words = " ".join(f"w{draw.randint(0, 10**6)}" for _ in range(60))
    rows = [(1, f"{words} jo@example.org"), (2, None), (3, "")]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [r.doc_id for r in found] == [1]
    model = corpus_pipeline.pieces.PieceEncoder(corpus_pipeline.pieces.read_model())
    text = model.library.decode(found[0].ids)
    assert text.startswith(words) and "example.org" not in text and len(found[0].ids) == found[0].n_tokens
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
