import random
import re
from collections import Counter, defaultdict

import pytest

from panelkit.llm import phrases
from tests.llm.conftest import make_docs


def plain_phrases(rows, least, top=2000):
    """The best phrases by language, counted one text after the other."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                for k in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[k:k + n])] += 1
    out = []
    for lang, f in counts.items():
        found = []
        for words, a in f.items():
            if len(words) < 2 or a < least:
                continue
            longer = [b for other, b in f.items() if len(other) > len(words) and b * 100 >= 80 * a
                      and any(other[k:k + len(words)] == words for k in range(len(other)))]
            if not longer:
                score, k = min((2000000 * a // (f[words[:k]] + f[words[k:]]), k) for k in range(1, len(words)))
                found.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with phrases of their own, in three languages, with copies and odd rows."""
    draw = random.Random(8)
    texts = []
    for k in range(240):
        words = [draw.choice(["The cat", "sat ON  the\tmat", "of course", "été", "a", "b", "c", "d", "in spite of all", "."])
                 for _ in range(40)]
        texts.append((draw.choice([" ", ", ", "\n", " "]).join(words), draw.choice(["en", "en", "fr", None])))
    return texts + [texts[0]] * 60 + [(None, "en"), ("", None), (" \t . ", "de"), ("one", "de")]


@pytest.mark.parametrize("share, bits", [(0.125, 1 << 28), (0.0, 1 << 28), (1.0, 1 << 15)])
def test_phrases_equal_a_plain_count(spark, rows, share, bits):
    """Without a sample, every phrase is found through the border; with a full table, all are counted."""
    docs = make_docs(spark, [text for text, _ in rows], [lang for _, lang in rows])
    found = phrases.frequent_phrases(docs, share=share, most_bits=bits)
    best = phrases.score_phrases(found, top=25).select("language", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sorted(map(tuple, best.collect())) == plain_phrases(rows, 30, top=25)


def test_no_documents(spark):
    found = phrases.frequent_phrases(make_docs(spark, ["a b"]).limit(0))
    assert phrases.score_phrases(found).count() == 0


def test_each_task_adds_up_one_range_of_hashes(spark):
    """Otherwise the counts that a task holds grow with the texts."""
    texts = spark.createDataFrame([("a b a b c", 1), ("b c", 1)], "text string, code long")
    counted = phrases._count(texts, 2, lambda hashes, whole: whole, 2, 37)
    assert counted.rdd.getNumPartitions() == 37
    assert sorted((r.size, r.n) for r in counted.collect()) == [(1, 2), (1, 2), (1, 3), (2, 2), (2, 2)]
