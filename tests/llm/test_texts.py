import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from panelkit.llm import archive, entropy, language, personal, pieces, placement

from .conftest import make_docs


def test_pieces_equal_the_library(spark, odd_texts):
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(4)
    parts = ["a", "b", "aa", "▁", "  ", " ", "é", "😀", "\x00", "th", "e", "\n", "ß", "漢", "1", ".", "l", "ing"]
    texts = [*odd_texts, *("".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(500))]
    got = pieces.encode_pieces(make_docs(spark, texts), pieces.read_model()).collect()
    assert {r.doc_id: r.ids for r in got} == {k: library.encode(text or "") for k, text in enumerate(texts)}


def test_words_in_use_stay_remembered(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 100)
    encoder, split = pieces.PieceEncoder(pieces.read_model()), []
    monkeypatch.setattr(encoder, "split", lambda text, whole=encoder.split: split.append(text) or whole(text))
    for k in range(1000):
        encoder.encode(f"often rare{k}")
    assert split.count("▁often") == 1


def test_personal_data_and_masks(spark, odd_texts):
    """All identifiers are made up for this test."""
    cases = {
        "write to jo.doe@mail.example.org.": ["email:9:32"],
        "a@b a@b.c@d.e": ["email:4:9"],
        "from 10.0.0.255 not 10.0.0.256 or 1.2.3": ["ip:5:15"],
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112": ["card:5:24"],
        "call +1 (988) 555-2485 now": ["phone:5:22"],
        "jo [at] example (dot) org": ["email:0:25"],
        "ask jo at example dot org today": ["email:4:25"],
        "call plus one nine eight eight five five five two four eight five": ["phone:5:65"],
        "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ": ["email:0:14"],
        "look at this. Org dot": [],
        "jо.smith@example.org": ["email:0:20", "email:2:20"],
        "jo@mail.example.cоm": ["email:0:17", "email:0:19"],
        "jo@mail.example (dot) org": ["email:0:15", "email:0:25"],
        "ask jo at example.org today": ["email:4:21"],
        "see us at example.org, or jo at example.org/faq; at noon.We": [],
        "ask us—jo@example.org—today": ["email:7:21"],
        "+1 988 555 2485 – 24 hours": ["phone:0:15"],
    }
    texts = [*odd_texts, *cases]
    docs = make_docs(spark, texts)
    got = {r.doc_id: r for r in personal.find_personal_data(docs).collect()}
    assert {texts[k]: r.spans.split(",") if r.spans else [] for k, r in got.items() if texts[k] in cases} == cases
    assert all(not got[k].spans for k in range(len(odd_texts)))
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(docs).collect()}
    assert masked[len(odd_texts)] == "write to <EMAIL>."
    assert masked[texts.index("jо.smith@example.org")] == masked[texts.index("jo@mail.example.cоm")] == "<EMAIL>"
    assert [masked[k] for k in range(len(odd_texts))] == odd_texts


def test_long_runs_of_digits_take_no_long():
    assert personal.plain_spans("1" * 200_000 + "." + "+" * 1000 + "a" * 100_000 + "@") == []


def test_scores_match_counts_and_sum_to_one(spark, odd_texts):
    texts = [*odd_texts, "Unseen words here", "again WORD"]
    docs = make_docs(spark, texts)
    train = F.col("doc_id") < len(odd_texts)
    got = entropy.score_texts(docs, train, frequent=100).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), None] for text in texts]
    counts = Counter(t for held in tokens[:len(odd_texts)] for t in held)
    total = sum(counts.values())
    for row in got:
        held = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in held)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(held), sum(counts[t] > 0 for t in held), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
    model = entropy.ClassModel([(5, 10, 3), (9, 7, 2), (entropy.END_ENDING, 4, 1)], [])
    assert model.mass.sum() == pytest.approx(21 + 0.5 * 6 + 0.5 * entropy.CLASSES)


def test_language_of_held_out_texts(spark, odd_texts):
    """Made-up languages that differ in their letters."""
    draw = random.Random(9)
    letters = {"aa": "abcdeé", "bb": "efghiü"}
    texts, langs = [*odd_texts], [None] * len(odd_texts)
    for k in range(400):
        lang = "aa" if k % 3 else "bb"
        texts.append(" ".join("".join(draw.choice(letters[lang]) for _ in range(5)) for _ in range(draw.randint(5, 90))))
        langs.append(lang)
    docs = make_docs(spark, texts, langs)
    network = language.train_language_network(docs.filter("doc_id % 5 <> 0"))
    got = {r.doc_id: r for r in language.identify_languages(docs, network).collect()}
    held_out = [k for k in range(len(odd_texts), len(texts)) if k % 5 == 0]
    assert sum(got[k].lang_pred == langs[k] for k in held_out) >= 0.97 * len(held_out)
    assert [got[k].lang_pred for k in (0, 1, 2, 10)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())


def test_archive_round_trip(spark):
    """Made-up pages, with a payload that looks like a record of its own."""
    trap = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
    pages = [(5, "http://www.b.org/x?q=1", "same"), (2, "https://a.org:8080/", "same"), (3, None, None), (4, "bad\r\nurl", ""),
             (1, "http://a.org/é", trap), (9, "http://[broken", "é漢")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = archive.archive_pages(table).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        1: (len(trap), "response", None), 2: (4, "response", None), 3: (0, "response", None), 4: (0, "revisit", 3),
        5: (4, "revisit", 2), 9: (5, "response", None)}
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    runs = archive.read_runs(spark, _folder_of(spark, table))
    assert [r.page_id for r in archive.merge_index(runs, range_rows=2).collect()] == [r.page_id for r in got]
    assert archive.archive_pages(table.limit(0)).count() == 0


def _folder_of(spark, table):
    folder = archive.Scratch(spark, "test").folder
    source = table.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
                          F.lit(archive.CAPTURED_AT).alias("captured_at"))
    archive.write_archives(source.repartition(3), folder, archive_bytes=1)
    return folder


def test_merge_of_sorted_runs():
    draw = random.Random(6)
    for k in (0, 1, 2, 5, 9):
        runs = [sorted((draw.randint(0, 20), j) for j in range(draw.randint(0, 8))) for _ in range(k)]
        assert list(archive.merge_runs(runs)) == sorted(sum(runs, []))


def test_placement_is_even_and_stable(spark, odd_texts):
    shards = [f"s{k}" for k in range(10)]
    table, fewer = placement.slot_table(shards, 10_007), placement.slot_table(shards[:-1], 10_007)
    counts = Counter(table.tolist())
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9) < 0.1 * len(table)
    rows = placement.place_on_shards(make_docs(spark, odd_texts), shards).collect()
    assert len(rows) == len(odd_texts) and all(shards[table_at] for table_at in range(10))
    with pytest.raises(ValueError):
        placement.slot_table(shards, 10_000)
