"""Alerts raised from the order and payment streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import filter_by_keys, stored_keys
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import silver
from tallyhouse.schemas import LOAD_TS, UNPAID_ORDERS
from tallyhouse.streaming.live_table import LiveTable


class UnpaidOrders(LiveTable):
    """Orders whose first payment did not arrive within the ``grace`` period after purchase.

    Deadlines are compared with a high-water mark: the latest load timestamp in either stream.
    Only a watchlist of orders without an on-time payment is rechecked as that mark advances.
    An on-time payment that is processed late clears the alert.
    """

    name = "unpaid_orders"
    schema = UNPAID_ORDERS
    grace = timedelta(days=7)

    def source(self) -> DataFrame:
        purchase_ts = silver.cast_to_silver("order_purchase_timestamp", "purchase_ts")
        payment_ts = col(LOAD_TS).alias("first_payment_ts")
        orders = self.bronze("raw_orders").select("order_id", LOAD_TS, purchase_ts)
        payments = self.bronze("raw_payments").select("order_id", LOAD_TS, payment_ts)
        return union_by_name([orders, payments])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df, new_df = self.record(batch_df, batch_id)
        new_events = new_df.dropna(subset="order_id")

        # The watchlist stores the high-water mark in an extra row with a null order_id.
        watchlist = self.table.companion("watchlist", batch_df.schema)
        previous_df = watchlist.read(before=batch_id)
        high_water_mark = previous_df.union(new_df).agg(F.max(LOAD_TS).alias(LOAD_TS))
        with stored_keys(new_events, ["order_id"]) as order_ids:
            events = new_events.union(
                filter_by_keys(history_df, order_ids, ["order_id"])
            )
            unchanged_df = previous_df.dropna(subset="order_id").join(
                order_ids, "order_id", "anti"
            )
            watchlist.replace(
                union_by_name(
                    [unchanged_df, self._not_paid_in_time(events), high_water_mark]
                ),
                batch_id,
            )

        watchlist_df = watchlist.read()
        is_overdue = self._deadline() <= watchlist_df.agg(F.max(LOAD_TS)).scalar()
        self.table.replace(watchlist_df.filter(is_overdue), batch_id)

    def _not_paid_in_time(self, events: DataFrame) -> DataFrame:
        min_timestamps = [
            F.min(name).alias(name) for name in ("purchase_ts", "first_payment_ts")
        ]
        orders = (
            events.groupBy("order_id").agg(*min_timestamps).dropna(subset="purchase_ts")
        )
        payment_ts = orders.first_payment_ts
        return orders.filter(payment_ts.isNull() | (payment_ts > self._deadline()))

    def _deadline(self) -> Column:
        return col("purchase_ts") + lit(self.grace)
