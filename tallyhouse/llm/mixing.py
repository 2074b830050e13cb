"""Mix sources to target weights using full replication and Pareto order sampling.

A source with a sampling rate of 2.4 contributes two copies of every document, plus a sample for the
remainder. Its documents get unequal inclusion probabilities and are ranked by random odds divided
by their inclusion odds (Rosén, "On sampling with probability proportional to size", 1997). Those
with the smallest ratios are selected. The sample size is fixed in advance, in the unit of document
size: with word counts, a source ends up within half a document of its target; with a size of one
per document, this is standard fixed-size row sampling.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm.columns import uniform, word_count
from tallyhouse.llm.spread import make_group_joiner, with_running_totals
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize

Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: dict[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mixture."""
    weight = lit(0.0)
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        counted = sources.withColumn("rows", lit(1))
        numbered = with_running_totals(
            counted, [], [asc_nulls_last("source")], ["rows"]
        )
        cycle_index = (col("rows_before") % len(cycle)).cast("int")
        weight = get(lit([float(value) for value in cycle]), cycle_index)
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Resamples a corpus to a target source mixture.

    A null source is treated as its own source. Zero-size documents get their source's full copies
    but are never sampled. Rows with the same id and text are sampled together. Results are
    deterministic regardless of row order or partitioning.

    Attributes:
        weights: Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
        scale: Output size as a multiple of the corpus size.
        max_copies: Maximum number of copies of a document. Any shortfall caused by this cap is
            redistributed among the other sources by weight.
        size: Document size. Defaults to the word count.
        priority: Sampling weight. A document's inclusion probability is proportional to it, capped
            at one. Defaults to the square root of the size. Documents with a null or non-positive
            priority are sampled last.
        seed: Random seed for sampling.
    """

    weights: Weights
    scale: float = 1.0
    max_copies: int = 3
    size: Column | None = None
    priority: Column | None = None
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the number of ``copies`` of each row in the mixture.

        The result also includes the row's ``doc_id``, ``source``, ``size`` and ``inclusion``
        probability, and its source's ``source_size`` and ``target``.
        """
        doc_stats = materialize(self._measured(docs).drop("doc"))
        planned = self._with_copies(doc_stats, self._rules(doc_stats))
        source_columns = ["source_size", "target"]
        return planned.select(
            "doc_id", "source", "size", *source_columns, "inclusion", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus, with all input columns and one row per copy.

        Copy counts come from one row of sampling rules per source, which avoids joining text by id.
        """
        doc_stats = self._measured(docs)
        planned = self._with_copies(
            doc_stats, self._rules(materialize(doc_stats.drop("doc")))
        )
        return planned.select("doc", explode(array_repeat(lit(0), "copies"))).select(
            "doc.*"
        )

    def _measured(self, docs: DataFrame) -> DataFrame:
        size = word_count("text") if self.size is None else greatest(self.size, lit(0))
        doc_stats = docs.select(
            struct("*").alias("doc"),
            "doc_id",
            "source",
            size.cast("long").alias("size"),
            lit(self.priority).cast("double").alias("priority"),
            uniform(self.seed, "doc_id", "text").alias("draw"),
        )
        priority = (
            sqrt("size") if self.priority is None else greatest("priority", lit(0))
        )
        return doc_stats.withColumn("priority", priority)

    def _rules(self, doc_stats: DataFrame) -> DataFrame:
        """Compute each source's target, full copy count and ``remainder`` sampling parameters."""
        priority_groups = doc_stats.groupBy("source", "priority").agg(
            F.sum("size").alias("size")
        )
        priority_groups = materialize(priority_groups)
        targets = materialize(self._targets(priority_groups))

        # The inclusion probability is priority * level, capped at one.
        buckets = make_group_joiner(targets, "source")(
            priority_groups, "priority"
        ).select(
            "source",
            col("size").alias("room"),
            (col("size") * col("priority")).alias("pull"),
            col("remainder").alias("amount"),
        )
        rules = join_null_safe(
            targets, _solve_capped_allocation(buckets, "source"), ["source"], "left"
        )
        rules = materialize(rules)

        eligible = _with_pareto_rank(doc_stats, rules).filter(
            "size > 0 AND remainder > 0"
        )
        # Duplicate rows have the same rank, so they are sampled as a unit.
        eligible = eligible.groupBy("source", "remainder", "rank").agg(
            F.sum("size").alias("size")
        )
        cumulative = with_running_totals(eligible, ["source"], ["rank"], ["size"])
        sampled = cumulative.filter(
            col("size_before") + col("size") / 2 <= col("remainder")
        )
        cutoffs = sampled.groupBy("source").agg(F.max("rank").alias("cutoff"))
        return materialize(join_null_safe(rules, cutoffs, ["source"], "left"))

    def _targets(self, size_df: DataFrame) -> DataFrame:
        sources = self.weights(
            size_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = materialize(sources)
        capacity = (col("source_size") * self.max_copies).cast("double")
        budget = self.scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
        buckets = sources.select(
            capacity.alias("room"),
            col("weight").alias("pull"),
            lit(budget).alias("amount"),
        )
        level = _solve_capped_allocation(buckets).first().level or 0.0
        target = least(capacity, level * greatest("weight", lit(0)))
        full_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
        return sources.select(
            "source",
            "source_size",
            target.alias("target"),
            full_copies.cast("int").alias("whole"),
            (target - full_copies * col("source_size")).alias("remainder"),
        )

    @staticmethod
    def _with_copies(doc_stats: DataFrame, rules: DataFrame) -> DataFrame:
        ranked = _with_pareto_rank(doc_stats, rules)
        is_sampled = (col("size") > 0) & (col("rank") <= col("cutoff"))
        return ranked.withColumn(
            "copies", col("whole") + when(is_sampled, 1).otherwise(0)
        )


def _solve_capped_allocation(buckets: DataFrame, *group_by: str) -> DataFrame:
    """Find the ``level`` at which ``min(room, level * pull)`` sums to each group's ``amount``.

    This is weighted water-filling: buckets saturate in order of capacity (``room``) over weight
    (``pull``). Each bucket gives a candidate level by assuming that only earlier buckets are
    saturated. No candidate overestimates and one is exact, so the maximum is the solution.
    """
    keys = [*group_by, "amount", (col("room") / col("pull")).alias("full_at")]
    grouped = buckets.filter("pull > 0").groupBy(*keys)
    grouped = grouped.agg(F.sum("room").alias("room"), F.sum("pull").alias("pull"))
    # Sum in descending order to avoid catastrophic cancellation when the remaining weight is small.
    cumulative = with_running_totals(
        grouped, group_by, [desc("full_at")], ["room", "pull"]
    )
    saturated_capacity = col("room_total") - col("room_before") - col("room")
    level = (col("amount") - saturated_capacity) / (col("pull_before") + col("pull"))
    return cumulative.groupBy(*group_by).agg(F.max(level).alias("level"))


def _with_pareto_rank(doc_stats: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the sampling rules, ``inclusion`` probability and ``rank``, breaking ties by ``draw``."""
    df = make_group_joiner(rules, "source")(doc_stats, "draw")
    prob = least(coalesce(col("level") * col("priority"), lit(0.0)), lit(1.0))
    draw = col("draw")
    ratio = coalesce(
        try_divide(draw * (1 - prob), (1 - draw) * prob), lit(float("inf"))
    )
    return df.withColumns(
        {"inclusion": prob, "rank": struct(ratio.alias("ratio"), "draw")}
    )
