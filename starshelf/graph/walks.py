"""PageRank and personalized PageRank, iterated until a proven error bound is met.

The expected visits ``v`` of a random walk before it teleports satisfy ``v = seed + propagate(v)``,
and the scores are ``v`` normalized to sum to 1. In this form dangling nodes need no special
handling. The change in ``v`` over the last step bounds the remaining error.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import PackedRows, spread_join
from starshelf.operators.ordering import number_rows, top_per_group
from starshelf.sources.scratch import materialize, materialize_with_metrics, release

DAMPING = 0.85
WALKS_PER_PASS = 16

_STEPS_PER_CHECKPOINT = 8
_EPSILON = 1e-13

# The slowest residuals decay by a factor of about 0.8 per step, so 4x the last change remains.
_EXTRAPOLATION_SQL = "greatest({0} + 4 * {0}_change, {0} / 2) AS {0}"
_CONVERGENCE_STATS_SQL = """
    struct(
        sum({0}), sum(greatest({0}_change, 0)), sum(greatest(-{0}_change, 0)), max(abs({0}_change))
    ) AS {0}"""


class _ConvergenceStats(NamedTuple):
    """Convergence metrics for one walk, aggregated over all nodes."""

    visits: float
    gained: float
    lost: float
    largest_change: float

    @property
    def unsettled(self) -> float:
        return max(self.gained, self.lost)

    @property
    def scale_error(self) -> float:
        """Upper bound on the relative error of ``visits``."""
        return self.unsettled * DAMPING / (1 - DAMPING) / self.visits


def page_rank(
    nodes: DataFrame, links: DataFrame, tolerance: float = 0.0009
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` to within a relative ``tolerance``.

    ``links`` must be distinct ``(source, target)`` pairs with no self-loops.
    """
    if nodes.isEmpty():
        return nodes.selectExpr("node", "0D AS score")
    with _build_transitions(links) as transitions:
        checkpoints = _iterate_walks(
            transitions, nodes.selectExpr("node", "1D AS visits"), ["visits"]
        )
        while True:
            state, (stats,) = next(checkpoints)
            # Every node starts one walk, so the largest change bounds every relative error.
            if stats.largest_change + stats.scale_error <= tolerance:
                return state.select(
                    "node", (F.col("visits") / stats.visits).alias("score")
                )


def personalized_page_rank(
    seeds: DataFrame, links: DataFrame, limit: int, tolerance: float = 0.009
) -> DataFrame:
    """Return the top ``limit`` other nodes for each seed, as ``(start, pos, node, score)``.

    Up to ``WALKS_PER_PASS`` walks are batched as columns of one DataFrame so they share joins.
    """
    numbered_seeds = number_rows(seeds, ["start"])
    seed_count = numbered_seeds.count()
    results = [
        seeds.selectExpr("start", "0 AS pos", "start AS node", "0D AS score").limit(0)
    ]
    with _build_transitions(links) as transitions:
        for offset in range(0, seed_count, WALKS_PER_PASS):
            batch_size = min(WALKS_PER_PASS, seed_count - offset)
            batch = numbered_seeds.selectExpr(
                "start", f"int(pos - {offset + 1}) AS lane"
            )
            batch = batch.filter(F.col("lane").between(0, batch_size - 1))
            top_nodes = _top_nodes_per_walk(
                transitions, batch, batch_size, limit + 1, tolerance
            )
            candidates = top_nodes.join(batch, "lane").filter("node != start")
            ranked = top_per_group(
                candidates, ["start"], [F.desc("score"), "node"], limit
            )
            results.append(ranked.select("start", "pos", "node", "score"))
    return union_all(results)


def _top_nodes_per_walk(
    transitions: PackedRows,
    batch: DataFrame,
    batch_size: int,
    limit: int,
    tolerance: float,
) -> DataFrame:
    """Return each walk's top ``limit`` ``(lane, node, score)`` rows; ``lane`` is the walk index."""
    visit_columns = [f"visits_{i}" for i in range(batch_size)]
    initial_visits = batch.selectExpr(
        "start AS node",
        *(f"double(lane = {i}) AS {column}" for i, column in enumerate(visit_columns)),
    )
    checkpoints = _iterate_walks(transitions, initial_visits, visit_columns)
    step_count = 0
    while True:
        state, walk_stats = next(checkpoints)
        step_count += _STEPS_PER_CHECKPOINT
        if step_count < limit:
            continue
        scores_sql = ", ".join(
            f"{column} / {stats.visits!r}D"
            for column, stats in zip(visit_columns, walk_stats)
        )
        scores = state.selectExpr(
            "node", f"posexplode(array({scores_sql})) AS (lane, score)"
        )
        top_nodes = top_per_group(
            scores.filter("score > 0"), ["lane"], [F.desc("score")], limit
        )
        min_scores = dict(top_nodes.groupBy("lane").min("score").collect())
        if all(
            _has_converged(stats, min_scores[i], tolerance)
            for i, stats in enumerate(walk_stats)
        ):
            return top_nodes.drop("pos")


def _has_converged(stats: _ConvergenceStats, score: float, tolerance: float) -> bool:
    # Without self-loops, residual mass can return to a node at most every second step.
    error = stats.unsettled * DAMPING / (1 - DAMPING**2) / stats.visits
    return error / score + stats.scale_error <= tolerance or error < _EPSILON


def _build_transitions(links: DataFrame) -> PackedRows:
    probabilities = materialize(
        aggregate(links, ["source"], f"{DAMPING}D / count(*) AS share")
    )
    return PackedRows(spread_join(links, probabilities, "source"), "source")


def _iterate_walks(
    transitions: PackedRows, initial_visits: DataFrame, visit_columns: Sequence[str]
) -> Iterator[tuple[DataFrame, list[_ConvergenceStats]]]:
    """Yield visits per ``node`` (one column per walk) and convergence stats at each checkpoint."""

    def format_exprs(template: str) -> list[str]:
        return [template.format(column) for column in visit_columns]

    def propagate(visits: DataFrame) -> DataFrame:
        edge_visits = transitions.join(visits.withColumnRenamed("node", "source"))
        return edge_visits.selectExpr(
            "target AS node", *format_exprs("{0} * share AS {0}")
        )

    visits = initial_visits = materialize(initial_visits)
    should_extrapolate = True
    residual = math.inf
    stale_states = []
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT - 1):
            visits = aggregate(
                propagate(visits).union(initial_visits),
                ["node"],
                *format_exprs("sum({0}) AS {0}"),
            )
        # Materialize because visits is used twice and Spark won't reuse a shuffle fed by a cache.
        visits = materialize(visits)
        previous_visits = visits.selectExpr("node", *format_exprs("{0} AS {0}_before"))
        last_step = aggregate(
            union_all([propagate(visits), initial_visits, previous_visits]),
            ["node"],
            *format_exprs("nvl(sum({0}), 0) AS {0}"),
            *format_exprs("nvl(sum({0}), 0) - nvl(sum({0}_before), 0) AS {0}_change"),
        )
        state, metrics = materialize_with_metrics(
            last_step, *format_exprs(_CONVERGENCE_STATS_SQL)
        )
        release(visits, *stale_states)
        stale_states = [state]
        walk_stats = [_ConvergenceStats(*metrics[column]) for column in visit_columns]
        yield state, walk_stats

        # Stop extrapolating once convergence is slower than plain power iteration guarantees.
        residual_bound = residual * DAMPING**_STEPS_PER_CHECKPOINT
        residual = sum(stats.unsettled for stats in walk_stats)
        should_extrapolate = should_extrapolate and residual <= residual_bound
        visits = state.selectExpr(
            "node", *format_exprs(_EXTRAPOLATION_SQL if should_extrapolate else "{0}")
        )
