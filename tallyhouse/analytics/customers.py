"""Customer analytics: segmentation, retention, location changes and identity resolution."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from tallyhouse.functions.times import (
    days_between,
    month_index,
    month_start,
    resolve_reporting_date,
)
from tallyhouse.operators.components import component_roots
from tallyhouse.operators.history import END, START
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.periods import PREVIOUS_REPORTING_DATE
from tallyhouse.plans import gold, silver
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.plans.reports import CUSTOMER_SEGMENTS
from tallyhouse.sources.bronze import read_table
from tallyhouse.sources.scratch import materialize

_UNIQUE_CUSTOMER_TOTALS = replace(
    gold.CUSTOMER_TOTALS,
    keys=("customer_unique_id",),
    distinct={"account_count": "customer_id", **gold.CUSTOMER_TOTALS.distinct},
)
_CUSTOMER_TOTALS_AS_OF = replace(gold.CUSTOMER_TOTALS, keys=("customer_id", "as_of"))


def customer_rfm(
    spark: SparkSession, bronze_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the recency, frequency and monetary (RFM) metrics from the gold segment report."""
    return CUSTOMER_SEGMENTS.build(Marketplace(spark, bronze_dir).table, as_of).drop(
        "segment"
    )


def person_segments(
    spark: SparkSession, bronze_dir: str, as_of: date | None = None
) -> DataFrame:
    """Assign gold segments per person, combining purchases across all of their accounts."""
    marketplace = Marketplace(spark, bronze_dir)
    purchases = gold.purchases(marketplace.order_rows, marketplace.items)
    totals = _UNIQUE_CUSTOMER_TOTALS.of(
        lookup(purchases, marketplace.people, "customer_id")
    )
    return gold.with_segment(totals, lit(resolve_reporting_date(as_of)))


def segment_migration(
    spark: SparkSession,
    bronze_dir: str,
    earlier: date = PREVIOUS_REPORTING_DATE,
    later: date | None = None,
) -> DataFrame:
    """Count customer transitions between gold segments across two reporting dates.

    Segments use only purchases made before each date. Customers with no purchases before
    ``earlier`` start in the ``New`` segment.
    """
    marketplace, later = Marketplace(spark, bronze_dir), resolve_reporting_date(later)
    as_of = col("as_of")
    purchases = (
        gold.purchases(marketplace.order_rows, marketplace.items)
        .withColumn("as_of", explode(array(lit(earlier), lit(later))))
        .filter(to_date("purchase_ts") < as_of)
    )
    segments = gold.with_segment(_CUSTOMER_TOTALS_AS_OF.of(purchases), as_of)
    from_seg, to_seg = (
        F.max(when(as_of == day, segments.segment)) for day in (earlier, later)
    )
    transitions = segments.groupBy("customer_id").agg(
        coalesce(from_seg, lit("New")).alias("from_segment"), to_seg.alias("to_segment")
    )
    transition_counts = (
        transitions.join(marketplace.customer_locations, "customer_id", "semi")
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customer_count"))
    )
    from_total = F.sum("customer_count").over(Window.partitionBy("from_segment"))
    return transition_counts.withColumn(
        "from_share", transition_counts.customer_count / from_total
    )


def cohort_retention(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by each person's first purchase month.

    Orders are pre-aggregated to one row per person and month to bound window partition sizes.
    """
    marketplace = Marketplace(spark, bronze_dir)
    by_account = (
        marketplace.placed_orders.dropna(subset="purchase_ts")
        .groupBy("customer_id", month_start("purchase_ts").alias("month"))
        .count()
    )
    by_person = (
        by_account.join(marketplace.people, "customer_id")
        .groupBy("customer_unique_id", "month")
        .agg(F.sum("count").alias("orders"))
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    cohort_age = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        by_person.groupBy("cohort_month", cohort_age)
        .agg(count("*").alias("active_people"), F.sum("orders").alias("order_count"))
        .withColumn("cohort_size", first("active_people").over(cohort_window))
        .withColumn("retention", col("active_people") / col("cohort_size"))
    )


def customer_state_moves(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize moves, returns to a previous location and average prior stay per state pair."""
    history = Marketplace(spark, bronze_dir).customer_history.dropna(
        subset="customer_id"
    )
    versions = materialize(history.select("customer_id", "city", "state", START, END))
    first_seen_locations = (
        versions.groupBy("customer_id", "city", "state")
        .agg(F.min(START).alias("changed_at"))
        .select("customer_id", "changed_at", lit(True).alias("first_time"))
    )
    return (
        silver.CUSTOMER_HISTORY.changes(versions)
        .join(first_seen_locations, ["customer_id", "changed_at"], "left")
        .groupBy(
            col("from.state").alias("from_state"), col("to.state").alias("to_state")
        )
        .agg(
            count("*").alias("move_count"),
            count_distinct("customer_id").alias("customer_count"),
            count_if(isnull("first_time")).alias("return_count"),
            avg(days_between(f"from.{START}", "changed_at")).alias("avg_stay_days"),
        )
    )


def customer_identity_groups(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Group customer ids into connected components, linked by any person id they have ever shared.

    The group id is the component's smallest customer id. Each account is linked only to the
    smallest account with the same person id (the anchor), so a widely shared id adds one edge per
    account rather than one per pair.
    """
    customers = read_table(spark, bronze_dir, "raw_customers").filter(
        isnotnull("customer_id")
    )
    links = customers.filter(isnotnull("customer_unique_id"))
    anchor = F.min("customer_id").alias("anchor")
    anchors = materialize(links.groupBy("customer_unique_id").agg(anchor))
    edges = lookup(links, anchors, "customer_unique_id").select("customer_id", "anchor")
    roots = component_roots(edges).withColumnRenamed("node", "customer_id")

    anchor_accounts = anchors.select(
        col("anchor").alias("customer_id"), "customer_unique_id"
    )
    accounts = (
        union_by_name([customers.select("customer_id"), anchor_accounts])
        .groupBy("customer_id")
        .agg(count("customer_unique_id").alias("anchored_ids"))
        .join(roots, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("root", "customer_id").alias("group_id"),
            "anchored_ids",
        )
    )
    groups = accounts.groupBy("group_id").agg(
        count("*").alias("account_count"),
        F.sum("anchored_ids").alias("unique_id_count"),
    )
    return lookup(accounts.drop("anchored_ids"), groups, "group_id")
