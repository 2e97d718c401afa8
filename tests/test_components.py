import random
from collections import defaultdict

import pytest

from visitbook.operators.components import connected_components


def flood_fill(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        members = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - members
        ):
            members = members | frontier
        unvisited -= members
        components.add(frozenset(members))
    return components


def found(spark, edges, node_type="string", **options):
    labelled = connected_components(
        spark.createDataFrame(edges, f"a {node_type}, b {node_type}"), **options
    ).collect()
    assert len(labelled) == len({node for edge in edges for node in edge})
    members = defaultdict(set)
    for node, component in labelled:
        members[component].add(node)
    return set(map(frozenset, members.values()))


@pytest.fixture
def links():
    """Return an edge list with a long chain, a hub, a cycle, a self-loop, duplicates and random edges."""
    rng = random.Random(4)
    chain = [(f"c{n:04d}", f"c{n + 1:04d}") for n in range(1_500)]
    hub = [("hub", f"h{n}") for n in range(1_200)]
    random_edges = [
        (f"r{rng.randrange(1_200)}", f"r{rng.randrange(1_200)}") for _ in range(700)
    ]
    return [
        *chain,
        *hub,
        *random_edges,
        *random_edges[:50],
        ("é", "🙂"),
        ("🙂", ""),
        ("", "é"),
        ("alone", "alone"),
    ]


def test_components_match_flood_fill(spark, links):
    assert found(spark, links) == flood_fill(links)


def test_components_match_flood_fill_with_small_batches(
    spark, links, no_broadcast, configure
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
            "spark.sql.shuffle.partitions": 3,
        }
    )
    assert found(spark, links, links_at_once=300) == flood_fill(links)


def test_supports_integer_node_ids(spark):
    edges = [(2**62 + n, 2**62 + n + 2) for n in range(50)]
    assert found(spark, edges, "long") == flood_fill(edges)


def test_empty_graph_has_no_components(spark):
    assert found(spark, []) == set()
