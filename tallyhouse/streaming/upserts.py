"""Streaming upserts that keep silver tables consistent by key, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.dedup import one_per_key
from tallyhouse.operators.joins import filter_by_keys, stored_keys
from tallyhouse.plans import silver
from tallyhouse.schemas import CURRENT_REVIEWS, LOAD_TS, SILVER
from tallyhouse.sources.scratch import materialized
from tallyhouse.streaming.live_table import LiveTable


class CurrentReviews(LiveTable):
    """The latest row per review by load timestamp, with the number of times it was sent.

    Incoming rows are deduplicated against the stored row, so stale late data cannot overwrite it.
    """

    name = "current_reviews"
    schema = CURRENT_REVIEWS
    key = ("review_id",)

    def source(self) -> DataFrame:
        reviews = silver.clean_reviews(self.bronze("raw_reviews"))
        return reviews.withColumnRenamed(LOAD_TS, "load_ts").withColumn(
            "times_sent", lit(1)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicate = partial(
            one_per_key, keys=self.key, newest="load_ts", summed=["times_sent"]
        )
        with materialized(deduplicate(batch_df)) as incoming_df:
            combined_df = incoming_df.unionByName(
                self.table.read_matching(incoming_df, self.key)
            )
            self.table.upsert(deduplicate(combined_df), batch_id)


class CustomerHistory(LiveTable):
    """SCD Type 2 customer location history that handles out-of-order rows.

    Each row is effective from its load timestamp. A late row can split or remove existing versions,
    or turn an unchanged duplicate into a location change. All rows are therefore kept in a ledger,
    which is used to rebuild the full history of each customer in a batch.
    """

    name = "dim_customers"
    schema = SILVER[name]
    key = ("customer_id",)

    def source(self) -> DataFrame:
        return self.bronze("raw_customers")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df, new_df = self.record(batch_df, batch_id)
        with stored_keys(new_df, self.key) as customer_ids:
            affected_df = new_df.union(
                filter_by_keys(history_df, customer_ids, self.key)
            )
            versions = silver.CUSTOMER_HISTORY.build(
                silver.customer_observations(affected_df)
            )
            self.table.upsert(versions, batch_id)
