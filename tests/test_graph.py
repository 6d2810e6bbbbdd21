"""Test graph queries against dense linear algebra and pure-Python reference implementations."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from starshelf.graph import queries, walks
from starshelf.graph.communities import find_communities
from starshelf.graph.components import connected_components
from tests.support import to_multiset, make_dataframe, select

EDGE_SCHEMA = "source int, target int"


def parametrize_datasets(query):
    cases = [(query, dataset, "plain_session") for dataset in ("sample_dir", "odd_dir")]
    return pytest.mark.parametrize(("query", "data", "session"), cases)


def load_graph(data_dir, condition="true"):
    nodes = [asin for (asin,) in select(data_dir, "SELECT asin FROM known")]
    edges_sql = (
        "SELECT DISTINCT asin, related_asin FROM known_links WHERE asin <> related_asin"
    )
    return nodes, select(data_dir, f"{edges_sql} AND {condition}")


def expected_visit_matrix(nodes, edges):
    """Return a matrix whose column j holds expected visit counts for a random walk from node j."""
    node_index = {node: i for i, node in enumerate(nodes)}
    out_degree = Counter(source for source, _ in edges)
    coefficients = np.eye(len(nodes))
    for source, target in edges:
        coefficients[node_index[target], node_index[source]] -= (
            0.85 / out_degree[source]
        )
    return np.linalg.inv(coefficients)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def modularity(directed_edges, labels):
    edges = {frozenset(edge) for edge in directed_edges}
    internal_edge_count = sum(
        len({labels[node] for node in edge}) == 1 for edge in edges
    )
    volumes = Counter(labels[node] for edge in edges for node in edge)
    expected_fraction = sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    return internal_edge_count / len(edges) - expected_fraction


def assert_most_visited(rows, start_nodes, nodes, edges, limit):
    visits = expected_visit_matrix(nodes, edges)
    rankings = defaultdict(list)
    for start, pos, node, score in sorted(rows):
        rankings[start].append((pos, node, score))
    assert set(rankings) <= set(start_nodes)
    for start in start_nodes:
        column = visits[:, nodes.index(start)]
        exact_scores = {
            n: s
            for n, s in zip(nodes, column / column.sum())
            if n != start and s > 1e-14
        }
        top_scores = sorted(exact_scores.values(), reverse=True)[:limit]
        assert [pos for pos, _, _ in rankings[start]] == list(
            range(1, len(top_scores) + 1)
        )
        for pos, node, score in rankings[start]:
            assert score == pytest.approx(exact_scores[node], rel=0.01)
            assert score == pytest.approx(top_scores[pos - 1], rel=0.01)


@parametrize_datasets(queries.product_link_importance)
def test_link_importance_approximates_exact_page_rank(outcome):
    data_dir, _, rows, _ = outcome.result()
    nodes, edges = load_graph(data_dir)
    visits = expected_visit_matrix(nodes, edges).sum(axis=1)
    exact_scores = dict(zip(nodes, visits / visits.sum()))
    assert {row.asin: row.score for row in rows} == pytest.approx(
        exact_scores, rel=0.001
    )
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    assert all(
        (r.in_links, r.out_links) == (in_degree[r.asin], out_degree[r.asin])
        for r in rows
    )


@pytest.mark.usefixtures("large_input_plans")
def test_page_rank_handles_cycle_dangling_node_and_isolated_node(spark):
    nodes = list(range(6))
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (4, 0)]
    visits = expected_visit_matrix(nodes, edges).sum(axis=1)
    scores = walks.page_rank(
        make_dataframe(spark, zip(nodes), "node int"),
        make_dataframe(spark, edges, EDGE_SCHEMA),
    )
    exact_scores = dict(enumerate(visits / visits.sum()))
    assert dict(scores.collect()) == pytest.approx(exact_scores, rel=0.001)


@parametrize_datasets(queries.requested_product_affinity)
def test_affinity_approximates_exact_personalized_page_rank(outcome):
    data_dir, _, rows, _ = outcome.result()
    requested = select(
        data_dir, "SELECT asin FROM known SEMI JOIN product_requests USING (asin)"
    )
    assert_most_visited(
        rows, [asin for (asin,) in requested], *load_graph(data_dir), limit=20
    )


def test_batched_personalized_page_rank_returns_only_reachable_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(walks, "WALKS_PER_PASS", 2)
    nodes = list(range(8))
    edges = [(node, node + 1) for node in range(6)]
    start_nodes = [0, 4, 7]
    rankings = walks.personalized_page_rank(
        make_dataframe(spark, zip(start_nodes), "start int"),
        make_dataframe(spark, edges, EDGE_SCHEMA),
        limit=3,
    )
    assert_most_visited(rankings.collect(), start_nodes, nodes, edges, limit=3)


@parametrize_datasets(queries.product_families)
def test_product_families_match_connected_components(outcome):
    data_dir, _, rows, _ = outcome.result()
    components = find_connected_components(
        *load_graph(data_dir, "relation_type = 'bought_together'")
    )
    assert to_multiset(rows) == to_multiset(
        (asin, min(members), len(members)) for asin, members in components.items()
    )


@pytest.mark.usefixtures("large_input_plans")
def test_long_chain_and_large_star_form_two_components(spark):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 3_000)),
        (7, 7),
    ]
    labels = connected_components(make_dataframe(spark, edges, EDGE_SCHEMA))
    assert to_multiset(labels.select("label")) == {(0,): 299, (1_000,): 2_000}


@parametrize_datasets(queries.product_communities)
def test_community_modularity_is_comparable_to_root_category_baseline(outcome):
    data_dir, _, rows, _ = outcome.result()
    nodes, edges = load_graph(data_dir)
    root_category_sql = (
        "SELECT asin, min(nullif(path[1], '')) FROM listed_paths GROUP BY asin"
    )
    root_category_labels = defaultdict(
        lambda: None, select(data_dir, root_category_sql)
    )
    labels = {row.asin: row.community_id for row in rows}
    sizes = Counter(labels.values())
    components = find_connected_components(nodes, edges)

    assert sorted(row.asin for row in rows) == sorted(nodes)
    assert modularity(edges, labels) > 0.75 * modularity(edges, root_category_labels)
    for asin, label, size in rows:
        assert labels[label] == label <= asin
        assert size == sizes[label]
        assert label in components[asin]


@pytest.mark.usefixtures("large_input_plans")
def test_hub_does_not_merge_separate_cliques(spark):
    clique_edges = [(a, b) for a in range(40) for b in range(a) if a // 10 == b // 10]
    edges = make_dataframe(
        spark, clique_edges + [(node, -1) for node in range(40)], EDGE_SCHEMA
    )
    labels = dict(find_communities(edges).collect())
    assert len({(node // 10, labels[node]) for node in range(40)}) == 4
    assert len({labels[node] for node in range(40)}) == 4
