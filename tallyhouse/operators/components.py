"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes
converges in O(log n) iterations, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import iterate


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two string ID columns. Root nodes get no row of their own in the result.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    star_edges = iterate(
        directed_edges.filter(col("node") != col("root")),
        _contract,
        settled=lambda edges: edges.filter("moved").count() == 0,
    )
    return star_edges.select("node", "root")


def _contract(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, then merge each node's targets."""
    next_hops = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("onward")
    )
    shortcut_edges = lookup(edges, next_hops, "root", "left").select(
        "node",
        coalesce("onward", "root").alias("root"),
        isnotnull("onward").alias("moved"),
    )
    min_roots = shortcut_edges.groupBy("node").agg(F.min("root").alias("smallest"))
    needs_merge = col("root") != col("smallest")
    merged_edges = lookup(shortcut_edges, min_roots, "node").select(
        when(needs_merge, col("root")).otherwise(col("node")).alias("node"),
        col("smallest").alias("root"),
        (col("moved") | needs_merge).alias("moved"),
    )
    return merged_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
