import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, node long, tokens string"


def make_docs(spark, texts, langs=None):
    """Documents with further columns, whose names operators might use themselves."""
    langs = langs or ["en"] * len(texts)
    rows = [(k, text, lang, "web", None if text is None else len(text), "x", 1, None)
            for k, (text, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: none, empty, blank, one word, very long, with signs of many kinds, repeated."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 8))) for _ in range(300)]
    long = " ".join(draw.choice(words) for _ in range(30_000))
    same = " ".join(draw.choice(words) for _ in range(80))
    return [None, "", " \n\t ", "word", long, same, same, same.replace(same.split()[40], "changed", 1),
            "a\x00b ▁c  é 漢字 😀\r\n<s> </s>", "x" * 5000, ". , !", " ".join(["again"] * 60)]
