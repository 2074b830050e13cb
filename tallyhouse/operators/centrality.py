"""PageRank on the item co-occurrence graph, with edges weighted by shared basket count.

The edge list is never built. Each iteration sums item outflows per basket, then sums those totals
per item and subtracts the item's own contribution. This takes two passes over the memberships
regardless of basket size.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import iterate, materialize


def page_rank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the total edge ``weight`` and PageRank ``score`` of each co-occurring ``item``.

    Chebyshev acceleration needs about a third as many steps as power iteration. Iteration stops
    once the residual guarantees that every score's relative error is within ``tolerance``.
    """
    # Numeric IDs are so compact that Spark would otherwise broadcast millions of rows per step.
    members = baskets.shared.hint("merge")
    weighted_degree = F.sum(col("size") - 1).alias("weight")
    nodes = materialize(
        baskets.shared.groupBy("item").agg(weighted_degree, count("*").alias("baskets"))
    )
    node_count, total_weight = nodes.agg(
        count("*"), F.sum(nodes.weight.cast("double"))
    ).first()
    if not node_count:
        return nodes.select("item", "weight", lit(0.0).alias("score"))

    teleport = (1 - damping) / node_count
    momentum = _chebyshev_weights(damping)
    weight = col("weight")
    score = col("score")
    previous_score = col("previous")
    flow = score / weight
    total_flow = F.sum("flow").alias("flow")
    residual = teleport + damping * (col("flow") - col("baskets") * flow) - score

    def update_scores(state: DataFrame) -> DataFrame:
        state = state.select(
            *nodes.columns, score.alias("previous"), state.next.alias("score")
        )
        outflows = state.select("item", flow.alias("flow"))
        basket_flows = (
            lookup(members, outflows, "item").groupBy("basket").agg(total_flow)
        )
        inflows = (
            lookup(members, basket_flows, "basket").groupBy("item").agg(total_flow)
        )
        next_score = previous_score + next(momentum) * (
            score + residual - previous_score
        )
        return state.join(inflows, "item").select(
            *nodes.columns, score, residual.alias("residual"), next_score.alias("next")
        )

    def has_converged(state: DataFrame) -> bool:
        # A residual of a * teleport + c * weight changes a score by at most
        # a * score + c * weight / (1 - damping). Each term may use half of the tolerance.
        error_budget = tolerance / (2 + 2 * tolerance)
        max_excess = F.max((F.abs("residual") - error_budget * teleport) / weight)
        return state.agg(
            max_excess <= error_budget * (1 - damping) * F.min(flow)
        ).first()[0]

    initial_score = teleport + damping * weight / total_weight
    converged = iterate(
        nodes.withColumns({"score": initial_score, "next": initial_score}),
        update_scores,
        has_converged,
    )
    return converged.select("item", "weight", "score")


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield momentum weights for an iteration with real eigenvalues within ``spectral_radius``."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
