"""Definitions of the five gold reports: source tables, full builds and incremental updates.

Report totals are additive over orders, so new or late-arriving rows only require recomputing the
orders they reference. Both the daily refresh and the streaming jobs rely on this.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.operators.gathering import CopartitionedTables, copartition
from tallyhouse.operators.rows import union_by_name
from tallyhouse.operators.totals import AggregateSpec
from tallyhouse.plans import gold

FACT = "fact"

TableReader = Callable[[str], DataFrame]


def entries_of(entries: DataFrame, fact: str) -> DataFrame:
    """Select one fact table's rows from ``entries``, a union tagged by source table in ``FACT``."""
    return entries.filter(col(FACT) == fact)


@dataclass(frozen=True)
class Report:
    """Definition of a gold report table.

    Attributes:
        key: The columns that uniquely identify a row.
        amount: The main monetary column, whose sum serves as a control total.
        facts: The tables passed to ``contributions``, in order, mapped to their required columns.
        dimensions: The tables passed to ``figures`` after the totals.
        dated: Whether ``figures`` also takes the reporting date.
        largest_first: Whether output is sorted by ``amount`` descending rather than by key.
    """

    name: str
    key: tuple[str, ...]
    amount: str
    facts: Mapping[str, tuple[str, ...]]
    contributions: Callable[..., DataFrame]
    totals: AggregateSpec
    figures: Callable[..., DataFrame]
    dimensions: tuple[str, ...] = ()
    dated: bool = False
    largest_first: bool = True

    @property
    def grain(self) -> str:
        """The first key column, shared by the report and its totals."""
        return self.key[0]

    def build(self, reader: TableReader, as_of: date | None = None) -> DataFrame:
        """Build the full report from the tables provided by ``reader``."""
        return self.from_totals(self.add_up(reader), reader, as_of)

    def add_up(self, reader: TableReader) -> DataFrame:
        """Aggregate the fact tables provided by ``reader`` into the report's totals."""
        return self.totals.of(self._contributed(reader))

    def from_totals(
        self, totals: DataFrame, reader: TableReader, as_of: date | None
    ) -> DataFrame:
        """Build the report from its totals and the dimension tables provided by ``reader``."""
        return self.figures(
            totals, *map(reader, self.dimensions), *([as_of] if self.dated else [])
        )

    def changes(
        self,
        existing: DataFrame,
        incoming: DataFrame,
        select_fact: Callable[[DataFrame, str], DataFrame] = entries_of,
    ) -> DataFrame:
        """Compute the deltas to apply to the totals for the ``incoming`` entries.

        ``existing`` holds the prior entries of every order referenced in ``incoming``. The before
        and after contributions are computed in one pass by prefixing ``order_id`` with a sign, so
        the two states are treated as separate orders. ``select_fact`` extracts the relevant rows
        of a fact table from the entries.
        """
        states = {"-": existing, "+": existing.unionByName(incoming)}
        entries = union_by_name(
            df.withColumn("order_id", concat(lit(prefix), "order_id"))
            for prefix, df in states.items()
        )
        sign = when(col("order_id").startswith("-"), -1).otherwise(1)
        return self.totals.changes(
            self._contributed(partial(select_fact, entries)), sign
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort the report's rows for presentation."""
        sort_cols = [desc_nulls_last(self.amount)] if self.largest_first else []
        return df.orderBy(*sort_cols, *map(asc_nulls_last, self.key))

    def _contributed(self, reader: TableReader) -> DataFrame:
        facts = (reader(name).select(*columns) for name, columns in self.facts.items())
        return self.contributions(*facts)


def fact_columns(reports: Sequence[Report]) -> dict[str, list[str]]:
    """Map each fact table to the columns required by any of ``reports``."""
    return {
        name: sorted(
            {column for other in reports for column in other.facts.get(name, ())}
        )
        for report in reports
        for name in report.facts
    }


def aggregate_reports(reports: Sequence[Report], reader: TableReader) -> DataFrame:
    """Compute totals for reports that join on ``order_id``, shuffling each fact table only once.

    Each output row holds one aggregate row of one report, in a struct column named after it.
    """
    columns = fact_columns(reports)
    facts = [
        reader(name).select(*columns[name]).filter(isnotnull("order_id"))
        for name in columns
    ]
    splits = copartition(facts, "order_id")

    def aggregate_split(report: Report, split: CopartitionedTables) -> DataFrame:
        split_report = replace(
            report, contributions=partial(report.contributions, join=split.join)
        )
        return split_report.add_up(dict(zip(columns, split.tables)).get)

    def aggregate_report(report: Report) -> DataFrame:
        partial_totals = union_by_name(
            aggregate_split(report, split) for split in splits
        )
        totals = (
            report.totals.combine(partial_totals) if len(splits) > 1 else partial_totals
        )
        return totals.select(struct("*").alias(report.name))

    return union_by_name(map(aggregate_report, reports))


DAILY_REVENUE = Report(
    name="rpt_daily_revenue",
    key=("order_date",),
    amount="gross_revenue",
    facts={
        "fact_orders": (
            "order_id",
            "customer_id",
            "order_status",
            "purchase_ts",
            "is_late",
        ),
        "fact_order_items": ("order_id", "total_value"),
    },
    contributions=gold.daily_contributions,
    totals=gold.DAILY_TOTALS,
    figures=gold.daily_figures,
    largest_first=False,
)
PRODUCT_PERFORMANCE = Report(
    name="rpt_product_performance",
    key=("product_id", "category_name_en"),
    amount="total_revenue",
    facts={
        "fact_orders": ("order_id", "order_status", "is_late"),
        "fact_order_items": ("order_id", "product_id", "price"),
        "fact_reviews": ("order_id", "review_score"),
    },
    contributions=gold.product_contributions,
    totals=gold.PRODUCT_TOTALS,
    figures=gold.product_figures,
    dimensions=("dim_products",),
)
CUSTOMER_SEGMENTS = Report(
    name="rpt_customer_segments",
    key=("customer_id",),
    amount="monetary",
    facts={
        "fact_orders": ("order_id", "customer_id", "purchase_ts"),
        "fact_order_items": ("order_id", "total_value"),
    },
    contributions=gold.purchases,
    totals=gold.CUSTOMER_TOTALS,
    figures=gold.customer_figures,
    dimensions=("dim_customers",),
    dated=True,
)
PAYMENT_ANALYSIS = Report(
    name="rpt_payment_analysis",
    key=("payment_type",),
    amount="total_value",
    facts={
        "fact_payments": (
            "order_id",
            "payment_type",
            "payment_installments",
            "payment_value",
        )
    },
    contributions=gold.payment_contributions,
    totals=gold.PAYMENT_TOTALS,
    figures=gold.payment_figures,
)
SELLER_PERFORMANCE = Report(
    name="rpt_seller_performance",
    key=("seller_id", "seller_city", "seller_state"),
    amount="total_revenue",
    facts={
        "fact_orders": ("order_id", "is_late"),
        "fact_order_items": ("order_id", "seller_id", "total_value"),
        "fact_reviews": ("order_id", "review_score"),
    },
    contributions=gold.seller_contributions,
    totals=gold.SELLER_TOTALS,
    figures=gold.seller_figures,
    dimensions=("raw_sellers",),
)
REPORTS = (
    DAILY_REVENUE,
    PRODUCT_PERFORMANCE,
    CUSTOMER_SEGMENTS,
    PAYMENT_ANALYSIS,
    SELLER_PERFORMANCE,
)
