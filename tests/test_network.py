"""Tests for graph algorithms, checked against a direct linear solve and Dijkstra's algorithm."""

import heapq
from collections import Counter, defaultdict
from statistics import mean

import numpy as np

from tarmac.operators.network import page_rank, shortest_paths
from tarmac.plans.analytics import jobs
from tests.support import assert_same_rows, run_reference_sql, column, to_rows


def solve_page_rank(nodes: list, weights: dict[tuple, float]) -> list[float]:
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        matrix[nodes.index(target), nodes.index(source)] = weight
    matrix[:, matrix.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(axis=0)
    return np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    ).tolist()


def dijkstra(edge_costs: dict[tuple, float], source: str, initial_cost) -> dict:
    min_costs, queue = {}, [(initial_cost, source)]
    while queue:
        cost, airport = heapq.heappop(queue)
        if airport not in min_costs:
            min_costs[airport] = cost
            for (origin, dest), edge_cost in edge_costs.items():
                if origin == airport:
                    heapq.heappush(queue, (cost + edge_cost, dest))
    return min_costs


def get_airport_codes(flights: list[dict]) -> list[str]:
    return sorted(
        {flight[col_name] for flight in flights for col_name in ("origin", "dest")}
    )


def test_delay_influence_matches_exact_page_rank(spark, data_dir):
    flights = to_rows(run_reference_sql(data_dir, "study_flights"))
    delayed_flights = [
        row for row in flights if row["is_delayed"] and row["dest"] != row["origin"]
    ]
    airports = get_airport_codes(flights)
    ranks = solve_page_rank(
        airports, Counter((row["dest"], row["origin"]) for row in delayed_flights)
    )
    expected = [
        {"airport_code": code, "influence": rank} for code, rank in zip(airports, ranks)
    ]
    assert_same_rows(
        jobs.airport_delay_influence(spark, data_dir), expected, tolerance=1e-8
    )


def test_page_rank_converges_on_long_chain_ending_in_cycle(spark):
    nodes = list(range(40))
    weights = {(node, node + 1): 1 for node in range(38)} | {(38, 20): 1}
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in weights], "node bigint, target bigint, weight int"
    )
    expected = [
        {"node": node, "rank": rank}
        for node, rank in zip(nodes, solve_page_rank(nodes, weights))
    ]
    assert_same_rows(
        page_rank(spark.range(40).toDF("node"), edges_df), expected, tolerance=1e-8
    )


def test_hub_reach_matches_dijkstra(spark, data_dir):
    flights = to_rows(run_reference_sql(data_dir, "study_flights"))
    departure_counts = Counter(flight["origin"] for flight in flights)
    hub = min(departure_counts, key=lambda code: (-departure_counts[code], code))
    durations = defaultdict(list)
    for flight in flights:
        if (flight["crs_elapsed_time"] or 0) > 0:
            durations[flight["origin"], flight["dest"]].append(
                flight["crs_elapsed_time"] + flight["delay_minutes"]
            )
    min_legs = dijkstra(dict.fromkeys(durations, 1), hub, 0)
    min_minutes = dijkstra(
        {route: mean(times) for route, times in durations.items()}, hub, 0.0
    )
    expected = [
        {
            "airport_code": code,
            "hub": hub,
            "fewest_legs": min_legs.get(code),
            "least_minutes": min_minutes.get(code),
        }
        for code in get_airport_codes(flights)
    ]
    assert_same_rows(jobs.hub_reach(spark, data_dir), expected)


def test_shortest_paths_minimizes_legs_and_minutes_independently(spark):
    chain_edges = [(f"S{i:02d}", f"S{i + 1:02d}", 1.0) for i in range(12)]
    extra_edges = [("S00", "S12", 500.0), ("S12", "S00", 1.0), ("ISLE", "S00", 1.0)]
    paths_df = shortest_paths(
        spark.createDataFrame(
            chain_edges + extra_edges, "origin string, dest string, minutes double"
        ),
        "S00",
    )
    assert column(paths_df, "fewest_legs", order_by="airport_code") == [*range(12), 1]
    assert column(paths_df, "least_minutes", order_by="airport_code") == list(range(13))
