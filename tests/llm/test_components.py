import numpy as np

from tickcast.llm.components import connected_components


def plain_components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {node: find(node) for node in root}


def test_components_equal_those_of_a_plain_search_in_one_and_many_parts(spark):
    rng = np.random.default_rng(4)
    chain = [(i + 1, i) for i in range(1_000, 1_200)]
    hub = [(5_000, i) for i in range(5_001, 5_300)]
    links = [*chain, *hub, (7, 7), (9, 8), (8, 9), (9, 8), *rng.integers(-300, 300, (250, 2)).tolist()]
    frame = spark.createDataFrame(links, "a long, b long").repartition(5)
    for part_links in (1_000_000, 200):
        found = connected_components(frame, part_links).collect()
        assert {r.node: r.component for r in found} == plain_components(links)
        assert len(found) == len(plain_components(links))
    assert connected_components(frame.limit(0)).count() == 0


def test_components_do_not_depend_on_the_number_of_shuffle_partitions(spark, monkeypatch):
    frame = spark.createDataFrame([(i + 1, i) for i in range(300)], "a long, b long")
    repartition = type(frame).repartition
    monkeypatch.setattr(type(frame), "repartition", lambda self, n, *by: repartition(self, max(n, 7) if by else n, *by))
    assert {r.node: r.component for r in connected_components(frame).collect()} == dict.fromkeys(range(301), 0)
