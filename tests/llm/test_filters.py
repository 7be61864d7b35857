import random
import re
from collections import Counter

import numpy as np
import pytest

from panelkit.llm import decontaminate, licences, quality
from panelkit.llm.text import word_hashes

from .conftest import make_docs


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(grams)
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = {k + j for k, gram in enumerate(grams) if often[gram] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_and_fixed_rules(spark, odd_texts):
    texts = [*odd_texts, "one two # three\none two # three\n\n \nx", "a b c d e a b c d e f g h i j k l m n o p"]
    got = quality.judge_quality(make_docs(spark, texts)).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = statistics(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        failed = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        # Too few texts for an estimate: only the fixed rules count.
        assert (row.base_failed, row.kept, row.distance) == (failed, not failed, None)


def test_outliers_are_rejected_although_many(spark):
    """Made-up texts, a tenth of them full of signs; a plain covariance would stretch to hold these."""
    draw = random.Random(5)
    texts = []
    for k in range(300):
        words = ["".join(draw.choice("etaoinshr") for _ in range(draw.randint(1, 9))) for _ in range(80)]
        texts.append(" ".join(w + "###" if k % 10 == 0 else w for w in words))
    got = quality.judge_quality(make_docs(spark, texts, [None] * 300)).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(0, 300, 10))


def test_quality_of_empty_table(spark, odd_texts):
    assert quality.judge_quality(make_docs(spark, odd_texts).limit(0)).count() == 0


def naive_tiles(text, item, least):
    """Words covered when the longest unmarked common run is marked again and again."""
    text, item, covered = list(text), list(item), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] is not None:
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return covered
        text[a:a + n], item[b:b + n] = [None] * n, [None] * n
        covered += n


def test_tiles_match_naive_search():
    draw = random.Random(8)
    for _ in range(60):
        text = [draw.choice("abc") for _ in range(draw.randint(0, 30))]
        item = [draw.choice("abc") for _ in range(draw.randint(0, 15))]
        tiles = decontaminate.greedy_tiles(word_hashes(" ".join(text)), word_hashes(" ".join(item)), 3)
        assert sum(t[2] for t in tiles) == naive_tiles(text, item, 3)
        assert all(text[a:a + n] == item[b:b + n] for a, b, n in tiles)


def test_passages_are_found_in_any_order(spark, odd_texts):
    parts = [" ".join(f"q{k}{j}" for j in range(8)) for k in range(4)]
    items = spark.createDataFrame([(1, ", ".join(parts)), (1, ", ".join(parts)), (2, None), (3, "too short"), (4, "")],
                                  "item_id long, text string")
    texts = [*odd_texts, "Before. " + " ".join(parts).upper() + " after", " x ".join(reversed(parts)), parts[0]]
    for block_chars in (10**6, 20):
        got = decontaminate.benchmark_overlaps(make_docs(spark, texts), items, block_chars=block_chars).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in got) == [
            (len(odd_texts), 1, 1.0, 1), (len(odd_texts) + 1, 1, 1.0, 4)]


def test_licences_match_brute_force(spark, odd_texts):
    notice = licences.TEMPLATES["MIT-text"].replace("  ", "").replace("Software", "software")
    texts = [*odd_texts, "Intro here.\nReleased under the MIT license\nbye", "x\n" + notice + "\ny", "All rights reserved"]
    got = {(r.doc_id, r.licence): (r.dice, r.first_line, r.last_line)
           for r in licences.scan_licences(make_docs(spark, texts)).collect()}

    def pairs(text):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
        return set(zip(words[:-1], words[1:], strict=True))

    expected = {}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        for name, template in licences.TEMPLATES.items():
            held = pairs(template)
            runs = [(2 * len(p & held) / (len(p) + len(held)), -(b - a), -a) for a in range(len(lines))
                    for b in range(a, len(lines)) if len(lines) < 100 and (p := pairs("\n".join(lines[a:b + 1])))]
            if runs and max(runs)[0] >= licences.LEAST_DICE:
                expected[k, name] = pytest.approx(max(runs)[0])
    assert {key: value[0] for key, value in got.items()} == expected
    assert got[len(odd_texts), "MIT"][1:] == (1, 1)


def test_licences_inside_lines_and_of_one_family(spark):
    """Made-up sentences around common notices."""
    cases = {
        "Copyright 2024 Acme Inc. All rights reserved.": {"all-rights-reserved"},
        "Hello.\nThis project is released under the MIT License. Enjoy it.": {"MIT"},
        "Licensed under the MIT License.": {"MIT"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "It comes under the GNU Lesser General Public License, version 3, as is.": {"LGPL-3.0"},
        "Some words. " + licences.TEMPLATES["BSD-3-Clause-text"] + " More words.": {"BSD-3-Clause-text"},
        "Use it under the terms that we agreed on.": set(),
    }
    found = {text: set() for text in cases}
    for row in licences.scan_licences(make_docs(spark, list(cases))).collect():
        found[list(cases)[row.doc_id]].add(row.licence)
    assert found == cases
    many = {f"made-up-{k}": f"under the made up terms of w{k}" for k in range(130)}
    got = licences.scan_licences(make_docs(spark, ["a b\nunder the made up terms of w129 c"]), many).collect()
    assert [(r.licence, r.dice, r.first_line, r.last_line) for r in got] == [("made-up-129", 1.0, 1, 1)]


def test_word_hashes_tell_words_apart():
    assert len(np.unique(word_hashes(" ".join(f"{a}{b}" for a in "abcxyz" for b in range(500))))) == 3000
