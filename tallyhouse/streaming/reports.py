"""Gold reports that follow the bronze tables batch by batch.

Rows that later rows may pair with are kept in a narrow, append-only ledger. For the orders that a
batch names, what they have counted so far is taken out of the totals and counted again with the
batch's rows. A stream that has caught up thus holds exactly the report over all of bronze.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import resolve_reporting_date
from tallyhouse.jobs.stored_report import StoredReport
from tallyhouse.operators.dedup import one_per_key
from tallyhouse.operators.joins import filter_by_keys, stored_keys
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import silver
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.plans.reports import FACT, Report, entries_of
from tallyhouse.schemas import GOLD, LOAD_TS
from tallyhouse.sources import files
from tallyhouse.sources.arrivals import stream_new_files
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.live_table import LiveTable

_REVIEWS = "fact_reviews"
_REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "has_comment",
    "review_creation_ts",
    LOAD_TS,
)
_SOURCES = {
    "fact_orders": ("raw_orders", silver.order_facts),
    "fact_order_items": ("raw_order_items", silver.item_facts),
    "fact_payments": ("raw_payments", silver.payment_facts),
    _REVIEWS: ("raw_reviews", silver.clean_reviews),
}
# The bronze table that supplies each dimension's keys.
_DIMENSION_SOURCES = {
    "dim_customers": "raw_customers",
    "dim_products": "raw_products",
    "raw_sellers": "raw_sellers",
}
# Sentinel source tag for entries that trigger a full refresh of the report.
_FULL_REFRESH = "everything"


class LiveReport(LiveTable):
    """A gold report updated incrementally, even when an order's rows arrive weeks apart.

    Each batch rewrites the rows affected by its facts, customers, products or sellers. A new
    translation or reporting date triggers a full refresh. ``as_of`` pins that date, which defaults
    to the processing date; a run that starts on a new day triggers a batch even without new data.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        report: Report,
        *,
        as_of: date | None = None,
        files_per_batch: int | None = None,
    ):
        self.name = report.name
        self.schema = GOLD[report.name]
        self.key = (report.grain,)
        self.report, self.as_of = report, as_of
        super().__init__(warehouse, files_per_batch=files_per_batch)
        self._new_dates = files.join_path(self.table.path, "_new_dates", "files")

    def start(self, interval: str | None = None) -> StreamingQuery:
        spark = self.warehouse.spark
        files.make_folder(spark, self._new_dates)
        if self.table.versions() and self.table.label() != self._label(
            resolve_reporting_date(self.as_of)
        ):
            spark.range(1, numPartitions=1).write.mode("append").parquet(
                self._new_dates
            )
        return super().start(interval)

    def source(self) -> DataFrame:
        def read_fact_stream(fact: str) -> DataFrame:
            table_name, transform = _SOURCES[fact]
            columns = _REVIEW_COLUMNS if fact == _REVIEWS else self.report.facts[fact]
            return transform(self.bronze(table_name)).select(
                lit(fact).alias(FACT), *columns
            )

        report, refresh_sources = self.report, []
        if "dim_products" in report.dimensions:
            refresh_sources.append(self.bronze("raw_category_translation"))
        if report.dated:
            refresh_sources.append(
                stream_new_files(self.warehouse.spark, self._new_dates)
            )
        dimension_updates = (
            self.bronze(_DIMENSION_SOURCES[name]).select(
                lit(name).alias(FACT), report.grain
            )
            for name in report.dimensions
        )
        refresh_markers = (
            df.select(lit(_FULL_REFRESH).alias(FACT)) for df in refresh_sources
        )
        return union_by_name(
            [*map(read_fact_stream, report.facts), *dimension_updates, *refresh_markers]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        report = self.report
        as_of = resolve_reporting_date(self.as_of)
        target = StoredReport(report, self.table)
        label = self._label(as_of)
        affected_keys = None
        history_df, new_df = self.record(batch_df, batch_id)
        if batch_id == 0:
            target.totals.replace(
                report.add_up(partial(_active_rows, new_df)), batch_id
            )
        else:
            with (
                stored_keys(
                    new_df.dropna(subset="order_id"), ["order_id"]
                ) as order_ids,
                materialized(
                    filter_by_keys(history_df, order_ids, ["order_id"])
                ) as affected_df,
            ):
                target.revise_totals(
                    report.changes(affected_df, new_df, _active_rows), version=batch_id
                )
            needs_full_refresh = (
                report.dimensions and not entries_of(new_df, _FULL_REFRESH).isEmpty()
            )
            if label == self.table.label() and not needs_full_refresh:
                dimension_updates = (
                    entries_of(new_df, name) for name in report.dimensions
                )
                changed_dfs = [target.totals.read_added([batch_id]), *dimension_updates]
                affected_keys = union_by_name(
                    df.select(report.grain) for df in changed_dfs
                )
        target.publish(
            affected_keys, self._dimension, as_of, version=batch_id, label=label
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append a batch to the ledger. Reviews can be updated, so store them as a changelog."""
        if _REVIEWS not in self.report.facts:
            return super().record(batch_df, batch_id)
        with materialized(batch_df.withColumn("sign", lit(1))) as incoming_df:
            existing_df = entries_of(
                self.ledger(incoming_df.schema).read(before=batch_id), _REVIEWS
            )
            reviews = entries_of(incoming_df, _REVIEWS)
            other_entries = incoming_df.filter(col(FACT) != _REVIEWS)
            with stored_keys(reviews, ["review_id"]) as review_ids:
                changes = _review_changes(
                    filter_by_keys(existing_df, review_ids, ["review_id"]), reviews
                )
                return super().record(union_by_name([other_entries, changes]), batch_id)

    def _dimension(self, name: str, keys: DataFrame | None) -> DataFrame:
        """Build a dimension from bronze, optionally filtered to ``keys``."""
        source, overrides = _DIMENSION_SOURCES[name], {}
        if keys is not None:
            overrides[source] = filter_by_keys(
                self.warehouse.read(source), keys, self.key
            )
        return Marketplace(
            self.warehouse.spark, self.warehouse.bronze_dir, overrides
        ).table(name)

    def _label(self, as_of: date) -> str:
        return f"{as_of:%Y%m%d}" if self.report.dated else ""


def _review_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return changelog rows that retract each review's previous row (-1) and add its latest (+1).

    The retraction needs its own entry because the latest row may reference a different order.
    """
    existing_df, incoming_df = (
        df.select(FACT, *_REVIEW_COLUMNS) for df in (existing_df, incoming_df)
    )
    previous_df = one_per_key(existing_df, ["review_id"], newest=LOAD_TS)
    latest_df = one_per_key(
        previous_df.union(incoming_df), ["review_id"], newest=LOAD_TS
    )
    return latest_df.withColumn("sign", lit(1)).union(
        previous_df.withColumn("sign", lit(-1))
    )


def _active_rows(entries: DataFrame, fact: str) -> DataFrame:
    """Return the rows of a fact table that have not been retracted."""
    fact_df = entries_of(entries, fact)
    if fact != _REVIEWS:
        return fact_df
    reviews = fact_df.groupBy("order_id", "review_id", "review_score")
    return reviews.agg(F.sum("sign").alias("balance")).filter(col("balance") > 0)
