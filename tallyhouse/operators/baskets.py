"""Exact item co-occurrence statistics without enumerating every pair in a basket.

One bulk order can contain much of the catalogue, and its pairs alone would outnumber all other
rows. No basket is capped or skipped. Instead, pair generation excludes each item's largest basket,
whose contribution is derived from its size or from a membership lookup.
"""

from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.scratch import materialize


class Baskets:
    """Deduplicated basket-item memberships, built from two string ID columns.

    Attributes:
        members: One row per ``basket`` and ``item``, with the basket's ``size``.
        shared: The rows of ``members`` that belong to multi-item baskets.
        tile: The tile size for splitting large baskets across tasks. Does not affect results.
    """

    def __init__(
        self, rows: DataFrame, basket_col: str, item_col: str, tile_size: int = 128
    ):
        pairs = rows.select(
            col(basket_col).alias("basket"), col(item_col).alias("item")
        )
        distinct_pairs = pairs.filter(
            isnotnull("basket") & isnotnull("item")
        ).distinct()
        basket_sizes = distinct_pairs.groupBy("basket").agg(F.count("*").alias("size"))
        self.members = materialize(lookup(distinct_pairs, basket_sizes, "basket"))
        self.shared = self.members.filter(col("size") > 1)
        self.tile = tile_size

    def count(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        counts_by_size = self.members.groupBy("size").agg(
            (F.count("*") / col("size")).alias("baskets")
        )
        return counts_by_size.agg(F.sum("baskets")).scalar()

    def numbered(self) -> tuple["Baskets", DataFrame]:
        """Return the multi-item baskets with numeric IDs, and an ``item`` to ``name`` mapping.

        Numeric IDs greatly reduce shuffle size for algorithms that make many passes over the data.
        """

        def assign_numeric_ids(id_col: str) -> DataFrame:
            # Materialize because the generated IDs are non-deterministic.
            ids = self.shared.select(id_col).distinct()
            return materialize(
                ids.withColumn(f"{id_col}_no", monotonically_increasing_id())
            )

        item_ids = assign_numeric_ids("item")
        members = lookup(
            lookup(self.shared, assign_numeric_ids("basket"), "basket"),
            item_ids,
            "item",
        )
        encoded = copy(self)
        encoded.members = encoded.shared = materialize(
            members.selectExpr("basket_no AS basket", "item_no AS item", "size")
        )
        return encoded, item_ids.selectExpr("item_no AS item", "item AS name")

    def repeated_pairs(self) -> DataFrame:
        """Return the pairs ``item_a < item_b`` that co-occur in at least two baskets.

        ``shared`` counts the baskets containing both items, and ``baskets_a`` and ``baskets_b``
        count those containing each item.

        This uses prefix filtering, as in set-similarity joins. If two items share two baskets, the
        smaller one is neither item's largest. Excluding each item's largest basket therefore still
        finds every such pair, and misses at most one of its baskets: the smaller of the two items'
        largest baskets.
        """
        item_stats = self.members.groupBy("item").agg(
            F.count("*").alias("baskets"), _largest_basket()
        )
        entry = struct("largest", "item", "baskets").alias("entry")
        entries = materialize(
            self._outside_own_largest(item_stats).select("basket", "size", entry)
        )
        pairs = self._pair_up(entries, entries).filter(col("a.item") < col("b.item"))
        candidates = pairs.groupBy(
            col("a.item").alias("item_a"),
            col("b.item").alias("item_b"),
            col("a.baskets").alias("baskets_a"),
            col("b.baskets").alias("baskets_b"),
            # The only basket that may have been missed, and the item to check for membership in it.
            least("a", "b")["largest"]["basket"].alias("basket"),
            greatest("a", "b")["item"].alias("item"),
        ).count()
        shared_count = col("count") + isnotnull("size").cast("int")
        return (
            candidates.join(self.shared, ["basket", "item"], "left")
            .select(
                "item_a",
                "item_b",
                shared_count.alias("shared"),
                "baskets_a",
                "baskets_b",
            )
            .filter(col("shared") >= 2)
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct ``neighbours`` of each ``item`` that appears in a multi-item basket.

        An item's neighbours are the other items in its largest basket, plus any additional ones in
        its remaining baskets. Items in the same set of large baskets share a ``profile``, a 128-bit
        hash of the basket IDs, so the contribution of those baskets is computed once per profile.
        """
        is_large = col("size") > self.tile
        digests = [
            bit_xor(when(is_large, xxhash64(lit(seed), "basket"))) for seed in (1, 2)
        ]
        profile = concat_ws(":", *digests).alias("profile")
        item_stats = materialize(
            self.shared.groupBy("item").agg(_largest_basket(), profile)
        )
        remaining_members = self._outside_own_largest(item_stats)

        entry = struct("profile", "largest").alias("entry")
        profiles = (
            remaining_members.filter(is_large)
            .select("basket", "size", entry)
            .distinct()
        )
        large_members = self.shared.filter(is_large).withColumnRenamed("item", "entry")
        large_pairs = self._pair_up(profiles, large_members).select(
            "a.*", col("b").alias("other")
        )
        large_neighbours = self._new_to_largest(large_pairs)

        small_members = self.shared.filter(~is_large).select(
            "basket", col("item").alias("other")
        )
        small_pairs = (
            remaining_members.filter(~is_large)
            .join(small_members, "basket")
            .drop("basket", "size")
        )
        small_neighbours = self._new_to_largest(
            small_pairs.filter(col("other") != col("item"))
        )

        partial_counts = [
            item_stats.withColumn("count", col("largest.size") - 1),
            lookup(item_stats, large_neighbours.groupBy("profile").count(), "profile"),
            small_neighbours.join(
                large_neighbours, ["profile", "other"], "anti"
            ).withColumn("count", lit(1)),
        ]
        counts = union_by_name(df.select("item", "count") for df in partial_counts)
        return counts.groupBy("item").agg(F.sum("count").alias("neighbours"))

    def _outside_own_largest(self, item_stats: DataFrame) -> DataFrame:
        """Join ``shared`` to ``item_stats``, excluding each item's largest basket."""
        return lookup(self.shared, item_stats, "item").filter(
            col("basket") != col("largest.basket")
        )

    def _new_to_largest(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct rows whose ``other`` item is not in their ``largest`` basket."""
        memberships = self.shared.select(
            struct("size", "basket").alias("largest"), col("item").alias("other")
        )
        return pairs.join(memberships, ["largest", "other"], "anti").distinct()

    def _pair_up(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Cross join each basket's ``entry`` values as ``a`` and ``b``, salted by tile."""
        num_tiles = ceil(col("size") / self.tile)
        all_tiles = explode(sequence(lit(0), num_tiles - 1)).alias("tile")
        assigned_tile = pmod(xxhash64("entry"), num_tiles).alias("tile")
        replicated = left.select("basket", all_tiles, col("entry").alias("a"))
        salted = right.select("basket", assigned_tile, col("entry").alias("b"))
        # Force a sort-merge join: a broadcast join would not distribute the tiles across tasks.
        return replicated.hint("merge").join(salted, ["basket", "tile"])


def _largest_basket() -> Column:
    """Return an aggregate expression for an item's largest basket, breaking ties by basket ID."""
    return F.max(struct("size", "basket")).alias("largest")
