import hashlib
import math

import pytest

from panelkit.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, row long, part string"


def plain_codes(rows, parts=8, entries=16, rounds=6, scale=4096):
    """Codes, errors and codebooks, counted one vector after the other."""
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    books = [[v[p * width:(p + 1) * width] for _, v in kept[:entries]] for p in range(parts)]

    def nearest(p, v):
        piece = v[p * width:(p + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry, strict=True)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        found = [[nearest(p, v)[1] for _, v in kept] for p in range(parts)]
        for p in range(parts):
            for k in range(len(books[p])):
                held = [v[p * width:(p + 1) * width] for (_, v), e in zip(kept, found[p], strict=True) if e == k]
                if held:
                    books[p][k] = [sum(column) // len(held) for column in zip(*held, strict=True)]
    rows = {i: [nearest(p, v) for p in range(parts)] for i, v in kept}
    return {i: ([k for _, k in r], sum(d for d, _ in r)) for i, r in rows.items()}, books


@pytest.mark.parametrize("owned", [7, 500_000])
def test_codes_equal_a_plain_count(spark, monkeypatch, owned):
    monkeypatch.setattr(vector_codes, "OWNED", owned)
    draw = __import__("random").Random(5)
    vectors = [(k, [draw.choice([-1, 0.5, 1]) * round(draw.random(), 2) for _ in range(16)]) for k in range(300)]
    vectors += [(300 + k, vectors[k % 3][1]) for k in range(150)]  # copies, a third of all rows
    odd = [(900, None), (901, [None] * 16), (902, [float("nan")] + [0.0] * 15), (903, [float("inf")] + [0.0] * 15),
           (904, [0.0] * 8)]
    table = spark.createDataFrame([(i, v, i % 4 or None, 1, "x") for i, v in vectors + odd], SCHEMA)
    vectors = [(row.vec_id, row.embedding) for row in table.filter("vec_id < 900").collect()]
    coded, books = vector_codes.compress_vectors(table)
    expected, expected_books = plain_codes(vectors)
    assert books.tolist() == expected_books
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == expected
    assert vector_codes.digest(books) == hashlib.sha256(
        ",".join(str(x) for part in expected_books for entry in part for x in entry).encode()).hexdigest()


def test_job_returns_codes_and_label_errors(spark, tmp_path):
    rows = [(k, [k / 8.0] * 8, None if k % 2 else 1, 0, "") for k in range(20)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.compress_embeddings_job(spark, str(tmp_path)).collect()
    expected, _ = plain_codes([(i, v) for i, v, *_ in rows])
    assert {r.vec_id: r.code for r in found} == {i: "".join(f"{k:02x}" for k in c) for i, (c, _) in expected.items()}
    for odd in (0, 1):
        total = sum(e for i, (_, e) in expected.items() if i % 2 == odd)
        assert {r.label_error for r in found if r.vec_id % 2 == odd} == {total}


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0] * 8, None, 0, ""), (2, [1.0] * 8, 5, 0, ""), (1, None, 1, 0, "")], SCHEMA)
    coded, books = vector_codes.compress_vectors(table)
    assert [(r.vec_id, r.label, r.codes, r.error) for r in coded.orderBy("label").collect()] == [
        (2, None, [0] * 8, 0), (2, 5, [0] * 8, 0)]
    assert books.shape == (8, 2, 1)
    coded, books = vector_codes.compress_vectors(table.filter("vec_id > 5"))
    assert coded.count() == 0 and books.size == 0 and coded.columns == ["vec_id", "label", "codes", "error"]
