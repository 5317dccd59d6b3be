"""Connected components of small graphs made up for the tests."""

from __future__ import annotations

import random

from meteoflow.llm import components


def test_components_match_a_plain_search(spark):
    draw = random.Random(5)
    links = [(n, n + 1) for n in range(40)] + [(50, n) for n in range(51, 90)]
    links += [(draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(70)] + [(7, 7), (3, 2)]
    root = {n: n for a, b in links if a != b for n in (a, b)}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(root) and {r.node: r.root for r in found} == root


def test_stars_are_taken_as_they_are(spark, monkeypatch):
    steps, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda rows, label: steps.append(label) or stored(rows, label))
    links = spark.createDataFrame([(1, n) for n in range(2, 9)] + [(20, 21)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert found == {**{n: 1 for n in range(1, 9)}, 20: 20, 21: 20}
    assert len(steps) == 2
