"""Smallest linked nodes against a plain search."""

import random

from crashlens.operators.components import smallest_linked


def test_smallest_linked_of_made_up_graph(spark, tmp_path):
    """Made-up links: a long chain in falling order, random clusters, and a node with very many neighbours."""
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(200)] + [(1000 + rng.randrange(300), 1000 + rng.randrange(300)) for _ in range(170)]
    links = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in links if a != b] + [(5000, 5001 + i) for i in range(300)]
    label = {node: node for link in links for node in link}
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = smallest_linked(spark.createDataFrame(links, "node long, other_node long"), str(tmp_path / "run")).collect()
    assert len(got) == len(label) and {r.node: r.label for r in got} == label
