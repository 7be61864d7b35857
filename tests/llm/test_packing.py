import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelkit.llm import packing
from tests.llm.conftest import make_docs


def best_fit(sizes, capacity):
    """Sequences that plain best fit needs, largest pieces first."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - size)
    return len(rooms)


def check_sequences(rows, capacity):
    """Sequences hold their pieces without gaps and within their capacity; returns their number."""
    held = defaultdict(list)
    for row in rows:
        held[row.sequence_id].append((row.offset, row.length))
    for pieces in held.values():
        pieces.sort()
        ends = np.cumsum([length for _, length in pieces])
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(held)


@pytest.mark.parametrize("tasks", [1, 9])
def test_packing_is_close_to_plain_best_fit(spark, tasks):
    """Also when gaps and pieces are dealt to many tasks, with a third of all pieces of one size."""
    draw = random.Random(4)
    sizes = [draw.choice([37, draw.randint(1, 99), draw.randint(1, 30)]) for _ in range(3000)] + [100] * 5
    pieces = spark.createDataFrame([(k % 50, n, "x") for k, n in enumerate(sizes)], "id long, length long, offset string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
        rows = packing.pack_pieces(pieces, capacity=100).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(row.length for row in rows) == sorted(sizes)
    assert check_sequences(rows, 100) <= best_fit(sizes, 100) * (1.01 if tasks == 1 else 1.03)


def test_job_places_all_tokens(spark, tmp_path, odd_texts):
    texts = odd_texts + ["<|endoftext|> it's  42\n\n\tdéja vu"] * 3
    make_docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    library.encode_special_tokens = True
    rows = packing.pack_documents_job(spark, str(tmp_path)).collect()
    check_sequences(rows, 1024)
    found = defaultdict(list)
    for row in rows:
        found[row.doc_id].append((row.piece, row.start, row.length, row.ids_crc32))
    for k, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        pieces = sorted(found[k])
        assert [p for p, *_ in pieces] == list(range(-(-len(ids) // 1024)))
        assert all(length == 1024 for _, _, length, _ in pieces[1:])
        assert [(start, crc) for _, start, _, crc in pieces] == [
            (start, zlib.crc32(ids[start:start + length])) for _, start, length, _ in pieces]
        assert sum(length for _, _, length, _ in pieces) == len(ids)


def test_no_documents(spark):
    pieces = packing.cut_texts(make_docs(spark, ["a"]).limit(0), packing.read_vocabulary())
    assert packing.pack_pieces(pieces).count() == 0
