import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from panelkit.llm import near_copies
from panelkit.llm import text as words_of
from panelkit.llm.components import connected_components

from .conftest import make_docs


def brute_force(texts, similarity=0.8):
    """(class, links) of each text by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = defaultdict(set)
    for a, b in combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if shared and shared >= similarity * (len(sets[a]) + len(sets[b]) - shared) - 1e-9:
            links[a].add(b)
            links[b].add(a)
    label = list(range(len(sets)))
    for _ in sets:
        label = [min([label[k], *(label[j] for j in links[k])]) for k in range(len(sets))]
    return {k: (label[k], len(links[k])) for k in range(len(sets))}


def near_group(draw, size, words=60):
    """Made-up copies of one text, each with some words changed, so that only some are similar."""
    first = [f"w{draw.randint(0, 10**6)}" for _ in range(words)]
    out = []
    for _ in range(size):
        copy = first[:]
        for _ in range(draw.randint(0, 2)):
            copy[draw.randrange(words)] = f"c{draw.randint(0, 10**6)}"
        out.append(" ".join(copy))
    return out


def test_matches_brute_force(spark, odd_texts, monkeypatch):
    draw = random.Random(1)
    texts = [*odd_texts, *near_group(draw, 60), *near_group(draw, 2), *near_group(draw, 5), "a b c", "a b c", "a b d"]
    # A small node size makes the large group go deeper and be compared in tiles.
    monkeypatch.setattr(near_copies, "NODE_SIZE", 8)
    # With this recall, a missing link would be a fault and not chance.
    got = near_copies.join_near_copies(make_docs(spark, texts), recall=1 - 1e-7).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == brute_force(texts)


def test_empty_table(spark, odd_texts):
    assert near_copies.join_near_copies(make_docs(spark, odd_texts).limit(0)).count() == 0


def test_common_grams_counts_intersections():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 60, n).astype(np.uint64)) for n in (0, 1, 20, 50, 80)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets[1:]]
    assert near_copies.common_grams(sets[1:], sets).tolist() == expected


def test_more_trees_for_deeper_paths():
    assert near_copies.path_survival(0.8, 1) > near_copies.path_survival(0.8, 6)
    assert near_copies.trees_for(0.999, 0.8, 6) > near_copies.trees_for(0.9, 0.8, 3)


def test_pairs_at_the_threshold_meet_in_deep_nodes():
    """Made-up signatures, of which each pair shares every token with the same chance."""
    draw, n = np.random.default_rng(7), 20_000
    left, right = draw.integers(0, 2**32, (2, n, near_copies.TOKENS), np.uint32)
    right = np.where(draw.random(left.shape) < 0.8, left, right)
    met = np.zeros(n, bool)
    for root in words_of.seeds(near_copies.trees_for(0.999, 0.8), 4):
        sides = []
        for tokens in (left, right):
            nodes, rows = np.full(n, root), np.arange(n)
            for _ in range(near_copies.MOST_LEVELS):
                nodes, at = near_copies.children(nodes, tokens[rows])
                rows = rows[at]
            sides.append(np.stack([rows.astype(np.uint64), nodes], axis=1).copy().view("u8,u8").ravel())
        met[np.intersect1d(*sides)["f0"].astype(int)] = True
    assert (~met).mean() <= 0.001


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
