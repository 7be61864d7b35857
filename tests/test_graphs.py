import random

from panelkit.operators.graphs import connected_components
from panelkit.plans import transmission

from .oracle import assert_matches


def test_long_chain_and_loop(spark):
    """A chain of 10,000 nodes in random order, a loop, a star, and links that lead nowhere."""
    nodes = random.Random(2).sample(range(1, 10**6), 10_000)
    links = list(zip(nodes[:-1], nodes[1:], strict=True))
    links += [(-3, -2), (-2, -1), (-1, -3), (-3, -2)] + [(2 * 10**6, 10**6 + k) for k in range(50)]
    links += [(-9, -9), (None, -8), (-8, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(nodes, min(nodes)), **dict.fromkeys([-1, -2, -3], -3),
                   **dict.fromkeys([2 * 10**6, *(10**6 + k for k in range(50))], 10**6)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_clusters_are_named_by_code_point(spark):
    """Made-up patients: P9 infects P10, which infects P100; P7 names itself, P8 someone unknown."""
    rows = [("P9", None), ("P10", "P9"), ("P100", "P10"), ("P7", "P7"), ("P8", "P5"), ("P6", "")]
    got = transmission.transmission_clusters(spark.createDataFrame(rows, "p_id string, suspected_contacted_patient string"))
    assert sorted(map(tuple, got.collect())) == [
        ("P10", "P10", 3), ("P100", "P10", 3), ("P6", "P6", 1), ("P7", "P7", 1), ("P8", "P8", 1), ("P9", "P10", 3)]


def test_clusters_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches(transmission.transmission_clusters_job(spark, folder), folder, transmission.TRANSMISSION_CLUSTERS_SQL)
