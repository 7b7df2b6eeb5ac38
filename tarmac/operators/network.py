"""Graph algorithms on the route network, implemented as iterative joins.

Each iteration joins the current airport values to the routes and aggregates per airport. Partial
aggregation limits skew from hubs. Lineage is truncated by writing alternately to two shared tables.
"""

from itertools import combinations_with_replacement, cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import ratio
from tarmac.operators.joins import join_lookup_to_aggregates
from tarmac.operators.relational import union_all
from tarmac.schemas import ROUTE
from tarmac.storage import Folder, checkpoint, materialize, working_folder

DAMPING = 0.85

_STEPS_PER_CYCLE = 6


def _distinct_airports(routes: DataFrame) -> DataFrame:
    return routes.select(F.explode(F.array(*ROUTE)).alias("airport_code")).distinct()


def airport_delay_influence(flights: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute weighted PageRank, treating each delayed flight as an edge from its destination to its origin."""
    propagates_delay = (F.col("is_delayed") == 1) & (F.col("origin") != F.col("dest"))
    routes = checkpoint(
        flights.groupBy(*ROUTE).agg(F.count_if(propagates_delay).alias("weight"))
    )
    edges = routes.select(
        F.col("dest").alias("node"), F.col("origin").alias("target"), "weight"
    )
    ranks = page_rank(
        _distinct_airports(routes).toDF("node"),
        edges.filter(F.col("weight") > 0),
        damping,
    )
    return ranks.toDF("airport_code", "influence")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from ``edges`` with ``node``, ``target`` and a positive ``weight``.

    Dangling nodes distribute their rank uniformly, as teleportation does, so it is enough to solve
    ``score = 1 + damping * inflow`` and normalize the final scores to sum to 1. Iteration stops once
    the relative change in every score is at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outflow"))
    transitions = join_lookup_to_aggregates(edges, out_weights, ["node"]).select(
        "node", "target", (damping * ratio("weight", "outflow")).alias("share")
    )
    # Self-loops with a null share carry every node and its previous scores through each iteration.
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(None).cast("double").alias("share")
    )
    with working_folder(nodes.sparkSession) as work_dir:
        return materialize(
            _iterate_until_converged(
                (work_dir / "shares").store(union_all(transitions, self_loops)),
                tolerance,
                work_dir,
            )
        )


def _iterate_until_converged(
    transitions: DataFrame, tolerance: float, work_dir: Folder
) -> DataFrame:
    scores = transitions.filter(F.isnull("share")).select(
        "node", F.lit(1.0).alias("score_0")
    )
    extrapolating = True
    previous_residual = float("inf")
    for table in cycle([work_dir / "even", work_dir / "odd"]):
        for _ in range(_STEPS_PER_CYCLE):
            scores = _add_next_score(scores, transitions)
        scores = table.store(scores)
        residual, weights = _extrapolate_cycle(scores)
        # Plain iteration always converges, so fall back to it permanently if extrapolation stalls.
        extrapolating = extrapolating and residual < previous_residual / 2
        iterates = [F.col(name) for name in scores.columns[2:]]
        estimate = (
            sum(w * score for w, score in zip(weights, iterates))
            if extrapolating
            else iterates[-1]
        )
        scores, previous_residual = (
            scores.select("node", estimate.alias("score_0")),
            residual,
        )
        if residual <= tolerance:
            total = scores.agg(F.sum("score_0")).first()[0]
            return scores.select("node", ratio("score_0", F.lit(total)).alias("rank"))


def _add_next_score(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    score_cols = scores.columns[1:]
    previous_score_exprs = [
        f"max(if(share IS NULL, {name}, NULL)) AS {name}" for name in score_cols
    ]
    next_score_expr = (
        f"1 + coalesce(sum(share * {score_cols[-1]}), 0) AS score_{len(score_cols)}"
    )
    contributions = join_lookup_to_aggregates(transitions, scores, ["node"], "inner")
    return contributions.groupBy(F.col("target").alias("node")).agg(
        *map(F.expr, [*previous_score_exprs, next_score_expr])
    )


def _extrapolate_cycle(scores: DataFrame) -> tuple[float, list[float]]:
    """Return the maximum relative change in the cycle's last iteration, and the extrapolation weights.

    Uses reduced rank extrapolation (Sidi, 2008): the weights sum to 1 and minimize the norm of the
    weighted sum of score deltas. This needs only the deltas' inner products, and reduces the iteration
    count to about a third.
    """
    score_cols = scores.columns[1:]
    deltas = [
        f"({current} - {previous})"
        for previous, current in zip(score_cols, score_cols[1:])
    ]
    pairs = list(combinations_with_replacement(range(len(deltas)), 2))
    residual, *inner_products = scores.selectExpr(
        f"max(abs({deltas[-1]}) / greatest({score_cols[-1]}, 1))",
        *[f"sum({deltas[i]} * {deltas[j]})" for i, j in pairs],
    ).first()
    if not residual:
        return 0.0, [0.0] * (len(deltas) - 1) + [1.0]
    gram = np.zeros((len(deltas), len(deltas)))
    for (i, j), product in zip(pairs, inner_products):
        gram[i, j] = gram[j, i] = product
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-14 * np.eye(len(deltas)), np.ones(len(deltas))
    )
    return residual, (weights / weights.sum()).tolist()


def hub_reach(flights: DataFrame) -> DataFrame:
    """Return the minimum legs and minutes, including average delays, from the busiest origin to each airport."""
    scheduled_minutes = F.col("crs_elapsed_time")
    avg_minutes = F.avg(
        F.when(scheduled_minutes > 0, scheduled_minutes + F.col("delay_minutes"))
    )
    routes = materialize(
        flights.groupBy(*ROUTE).agg(
            F.count("*").alias("flights"), avg_minutes.alias("minutes")
        )
    )
    departures = routes.groupBy("origin").agg(F.sum("flights").alias("flights"))
    hub = departures.agg(
        F.min_by("origin", F.struct(-F.col("flights"), "origin"))
    ).first()[0]
    distances = shortest_paths(routes.filter(F.isnotnull("minutes")), hub)
    return (
        _distinct_airports(routes)
        .join(distances, "airport_code", "left")
        .select(
            "airport_code",
            F.lit(hub).cast("string").alias("hub"),
            "fewest_legs",
            "least_minutes",
        )
    )


def shortest_paths(routes: DataFrame, source: str) -> DataFrame:
    """Return ``fewest_legs`` and ``least_minutes`` for each ``airport_code`` reachable from ``source``.

    Runs Bellman-Ford on both metrics at once. Each iteration relaxes only the routes out of airports
    that improved in the previous one, until none improves.
    """
    with working_folder(routes.sparkSession) as work_dir:
        return materialize(_relax_routes(routes, source, work_dir))


def _relax_routes(routes: DataFrame, source: str, work_dir: Folder) -> DataFrame:
    distances = routes.sparkSession.range(1, numPartitions=1).select(
        F.lit(source).cast("string").alias("airport_code"),
        F.lit(0).alias("fewest_legs"),
        F.lit(0.0).alias("least_minutes"),
        F.lit(True).alias("improved"),
    )
    metrics = ["fewest_legs", "least_minutes"]
    current_best = F.struct(*[F.min(name).alias(name) for name in metrics])
    previous_best = F.struct(
        *[F.min(F.when(F.col("known"), F.col(name))).alias(name) for name in metrics]
    )
    for table in cycle([work_dir / "even", work_dir / "odd"]):
        frontier = distances.filter("improved").withColumnRenamed(
            "airport_code", "origin"
        )
        candidates = routes.join(frontier, "origin").select(
            F.col("dest").alias("airport_code"),
            (F.col("fewest_legs") + 1).alias("fewest_legs"),
            (F.col("least_minutes") + F.col("minutes")).alias("least_minutes"),
            F.lit(False).alias("known"),
        )
        distances = table.store(
            union_all(
                distances.select("airport_code", *metrics, F.lit(True).alias("known")),
                candidates,
            )
            .groupBy("airport_code")
            .agg(
                *[F.min(name).alias(name) for name in metrics],
                (current_best != previous_best).alias("improved"),
            )
        )
        if distances.filter("improved").isEmpty():
            return distances.drop("improved")
