"""Test graph jobs on handcrafted graphs, and against plain Python if there is no SQL reference."""

import random
from itertools import pairwise
from unittest.mock import Mock

import pytest

from reelkin.operators.graph import adjacency, cores
from reelkin.operators.graph.adjacency import Adjacency
from reelkin.plans import degrees, paths, structure
from reelkin.sources.graph_text import adjacency_lists
from reelkin.sources.lines import read_lines
from reelkin.storage.output import BadInputError, Output
from tests import brute_force
from tests.support import (
    counted_jobs,
    get_max_task_share,
    rows_of,
    read_stored_rows,
    make_tables,
)

SMALL_GRAPH = ["1 2 3", "2 1 4", "3 1 4", "3 4", "4 5", "6"]
CHAIN_GRAPH = [f"{vertex} {vertex + 1}" for vertex in range(11)]
GRAPHS_WITH_FEW_PATHS = {
    "islands": [
        *CHAIN_GRAPH[:4],
        *(f"{vertex} {vertex + 1}" for vertex in range(10, 40_010, 2)),
    ],
    "nearly complete": [f"{a} {b}" for a in range(120) for b in range(a) if a + b > 1],
    "long chain": [f"{vertex} {vertex + 1}" for vertex in range(2_000)],
}


def read_stored_graph(data_dir):
    return brute_force.parse_graph(
        [row["line"] for row in read_stored_rows(data_dir, "graph_lines")]
    )


def assert_betweenness_is_close(df, graph):
    exact = brute_force.compute_betweenness(graph)
    estimates = dict(rows_of(df))
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[vertex] - exact[vertex]) <= 0.05 for vertex in exact)
    assert all(estimates[vertex] == 0 for vertex in exact if exact[vertex] == 0)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.15)


def test_sums_degree_across_lines_and_breaks_ties_by_highest_id(spark):
    data = make_tables(
        spark, graph_lines=SMALL_GRAPH, name_lines=['3 "Third"', '3 "Later"']
    )
    expected = [(1, 2), (2, 2), (3, 3), (4, 1), (6, 0)]
    assert rows_of(degrees.vertex_degree(spark, data), "vertex", "degree") == expected
    tied_data = data | make_tables(spark, graph_lines=SMALL_GRAPH[:3])
    assert rows_of(degrees.most_connected_vertex(spark, tied_data)) == [(3, "Third", 2)]


@pytest.mark.parametrize(
    ("lines", "start", "target", "expected"),
    [
        pytest.param(SMALL_GRAPH, 1, 4, (2, 3), id="a repeated edge arrives twice"),
        pytest.param(SMALL_GRAPH, 1, 5, (3, 1), id="arrivals are not paths"),
        pytest.param(
            SMALL_GRAPH, 1, 1, (2, 2), id="equal ends give the shortest cycle"
        ),
        pytest.param(["1 1"], 1, 1, (1, 1), id="a self-loop is a cycle"),
        pytest.param(SMALL_GRAPH, 5, 1, (None, 0), id="edges are directed"),
        pytest.param(SMALL_GRAPH, 1, 6, (None, 0), id="isolated target"),
        pytest.param(CHAIN_GRAPH, 0, 10, (10, 1), id="ten hops are found"),
        pytest.param(CHAIN_GRAPH, 0, 11, (None, 0), id="eleven are not"),
    ],
)
def test_separation(spark, lines, start, target, expected):
    result_df = paths.hops_between(
        spark, make_tables(spark, graph_lines=lines), start, target
    )
    assert rows_of(result_df, "hops", "arrivals") == [expected]


def test_shortest_path_breaks_ties_lexicographically(spark):
    lines = ["1 3 2", "2 9", "3 4", "4 5", "9 5"]
    path_df = paths.shortest_path(
        spark, make_tables(spark, graph_lines=lines, name_lines=[]), 1, 5
    )
    assert rows_of(path_df, "step", "vertex") == [(0, 1), (1, 2), (2, 9), (3, 5)]


@pytest.mark.parametrize("seed", [0, pytest.param(1, marks=pytest.mark.thorough)])
def test_paths_in_random_graph_match_brute_force(spark, seed):
    rng = random.Random(seed)
    lines = [
        f"{v} {(v + rng.randint(-9, 12)) % 150}" for v in range(150) for _ in range(5)
    ]
    graph = brute_force.parse_graph(lines)
    data = make_tables(spark, graph_lines=lines, name_lines=[])
    distances = brute_force.compute_distances(graph, 0)
    target = rng.choice([vertex for vertex in distances if distances[vertex] == 7])

    last_hops = [
        (v, graph[v].count(target), 7)
        for v in distances
        if distances[v] == 6 and target in graph[v]
    ]
    assert rows_of(paths.last_hops(spark, data, 0, target)) == sorted(last_hops)
    path = [0]
    for hops_left in reversed(range(7)):
        candidates = [
            v
            for v in graph[path[-1]]
            if brute_force.compute_distances(graph, v).get(target) == hops_left
        ]
        path.append(min(candidates))
    result_df = paths.shortest_path(spark, data, 0, target)
    assert rows_of(result_df, "step", "vertex") == list(enumerate(path))


def test_strict_mode_rejects_malformed_lines_but_allows_blank_lines(spark):
    valid_data = make_tables(spark, graph_lines=["1 2", " "], name_lines=["", "7"])
    assert rows_of(degrees.most_connected_vertex(spark, valid_data, strict=True)) == [
        (1, None, 1)
    ]
    for malformed_data in (
        make_tables(spark, graph_lines=["1 x"]),
        make_tables(spark, name_lines=['1 "open']),
    ):
        with pytest.raises(BadInputError):
            paths.degrees_of_separation(spark, valid_data | malformed_data, strict=True)


def test_adjacency_rewrite_is_idempotent(spark, awkward_data, out):
    first_df = degrees.adjacency_rewrite(spark, awkward_data, out=out)
    written_df = read_lines(spark, Output(spark, out).table("adjacency").current_path())
    second_df = degrees.adjacency_rewrite(spark, {"graph_lines": written_df})
    assert rows_of(second_df, "line") == rows_of(first_df, "line")
    assert set(rows_of(second_df, "added_count")) == {(0,)}


def test_connected_components_converge_quickly_on_long_chain(spark):
    lines = [f"{vertex + 1} {vertex}" for vertex in range(5, 3_005)] + [
        "1",
        "2 2",
        "3 4",
    ]
    result_df = structure.connected_components(
        spark, make_tables(spark, graph_lines=lines)
    )
    small_components = [(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 3, 2)]
    assert rows_of(result_df) == small_components + [
        (vertex, 5, 3_001) for vertex in range(5, 3_006)
    ]


@pytest.mark.parametrize("width", [1, pytest.param(2, marks=pytest.mark.thorough)])
def test_core_numbers_converge_quickly_on_long_chain(spark, monkeypatch, width):
    monkeypatch.setattr(cores, "_store", Mock(wraps=cores._store))
    lines = [
        f"{vertex} {vertex + width} {vertex - vertex % width}"
        for vertex in range(3_000)
    ]
    lines += [
        f"{5_000 + vertex} {5_000 + (vertex + 1) % 50}" for vertex in range(50)
    ] + ["0 5000"]
    expected = brute_force.compute_core_numbers(
        brute_force.to_undirected(brute_force.parse_graph(lines))
    )
    result_df = structure.core_numbers(spark, make_tables(spark, graph_lines=lines))
    assert dict(rows_of(result_df, "vertex", "core")) == expected
    assert cores._store.call_count < 24


@pytest.mark.thorough
def test_core_numbers_stay_exact_when_cascading_every_other_iteration(
    spark, monkeypatch
):
    monkeypatch.setattr(cores, "STEPS_PER_TOPPLING", 2)
    rng = random.Random(4)
    lines = [
        f"{v} {v + rng.randint(1, 7)}"
        for v in range(2_000)
        for _ in range(1 + v // 400)
    ]
    expected = brute_force.compute_core_numbers(
        brute_force.to_undirected(brute_force.parse_graph(lines))
    )
    result_df = structure.core_numbers(spark, make_tables(spark, graph_lines=lines))
    assert dict(rows_of(result_df, "vertex", "core")) == expected


def test_converging_core_numbers_use_full_or_incremental_updates_without_cascading(
    spark, monkeypatch
):
    for name in ("_store", "_listen", "_toppled"):
        monkeypatch.setattr(cores, name, Mock(wraps=getattr(cores, name)))
    lines = [f"{a} {b}" for a in range(30) for b in range(a)] + ["99"]
    for chain_id, length in enumerate([11, *[2, 3, 4, 5, 6, 7] * 10], start=1):
        chain = [chain_id % 30, *range(100 * chain_id, 100 * chain_id + length)]
        lines += [f"{a} {b}" for a, b in pairwise(chain)]
    expected = brute_force.compute_core_numbers(
        brute_force.to_undirected(brute_force.parse_graph(lines))
    )
    result_df = structure.core_numbers(spark, make_tables(spark, graph_lines=lines))
    assert dict(rows_of(result_df, "vertex", "core")) == expected
    assert (
        cores._store.call_count > cores.STEPS_PER_TOPPLING and not cores._toppled.called
    )
    assert 0 < cores._listen.call_count < cores._store.call_count / 2


def test_separation_runs_few_spark_jobs(spark, tiny_data):
    with counted_jobs(spark) as job_ids:
        assert paths.degrees_of_separation(spark, tiny_data).first().hops > 2
    assert len(job_ids) <= 23


def test_hub_sketches_are_not_sent_along_every_edge(spark, monkeypatch):
    original_send, bytes_sent = Adjacency.send, []

    def send_and_record_bytes(graph, state_df):
        messages_df = original_send(graph, state_df)
        if "sketch" in messages_df.columns:
            bytes_sent.append(
                messages_df.selectExpr("sum(length(sketch))").first()[0] or 0
            )
        return messages_df

    monkeypatch.setattr(Adjacency, "send", send_and_record_bytes)
    lines = [
        line for vertex in range(1, 2_000) for line in (f"0 {vertex}", f"{vertex} 0")
    ]
    actual = rows_of(
        paths.approx_separation_profile(spark, make_tables(spark, graph_lines=lines))
    )
    assert [row[1] for row in actual] == pytest.approx(
        [5_998, *[2_000**2] * 9], rel=0.15
    )
    assert sum(bytes_sent) < 1_000 * len(lines)


@pytest.mark.parametrize(
    "island_size", [3, pytest.param(40, marks=pytest.mark.thorough)]
)
def test_betweenness_with_many_small_components(spark, island_size):
    rng = random.Random(1)
    lines = [
        f"{vertex} {vertex - rng.randint(1, vertex % island_size)}"
        for vertex in range(1_200)
        if vertex % island_size
    ]
    estimates_df = structure.approx_betweenness(
        spark, make_tables(spark, graph_lines=lines)
    )
    assert_betweenness_is_close(
        estimates_df, brute_force.to_undirected(brute_force.parse_graph(lines))
    )


@pytest.mark.parametrize("shape", GRAPHS_WITH_FEW_PATHS)
def test_betweenness_when_few_pairs_have_intermediate_vertices(spark, shape):
    lines = GRAPHS_WITH_FEW_PATHS[shape]
    estimates_df = structure.approx_betweenness(
        spark, make_tables(spark, graph_lines=lines)
    )
    assert_betweenness_is_close(
        estimates_df, brute_force.to_undirected(brute_force.parse_graph(lines))
    )


def test_high_degree_vertex_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(adjacency, "EDGES_PER_TASK", 2_000)
    monkeypatch.setattr(adjacency, "SMALLEST_BLOCK", 100)
    lines = [
        line for vertex in range(1, 10_001) for line in (f"0 {vertex}", f"{vertex} 0")
    ]
    adjacency_df = adjacency_lists(make_tables(spark, graph_lines=lines)["graph_lines"])
    with Adjacency(adjacency_df) as graph:
        messages_df = graph.send(adjacency_df.select("vertex").distinct())
        assert messages_df.count() == len(lines)
        assert get_max_task_share(messages_df) < 0.25
