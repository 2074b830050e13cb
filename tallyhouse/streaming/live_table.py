"""Base class for tables maintained by a streaming query.

Watermarks are not used because rows can arrive months late and none may be dropped. Since state
can never be evicted, it is kept in Parquet tables. Spark's state store would permanently fix the
partition count and could not split the state of a hot key.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.sources.bronze import stream_table
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import await_queries, with_trigger


class LiveTable(ABC):
    """A table updated incrementally by a streaming query over bronze.

    Subclasses version every write with the batch ID and read state from before that version.
    This makes replays idempotent: an interrupted batch completes only its missing writes.

    Attributes:
        name: The table's name in the warehouse's ``live`` layer.
        schema: The output schema.
        key: If set, batches upsert rows by this key instead of replacing the table.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()

    def __init__(self, warehouse: Warehouse, *, files_per_batch: int | None = None):
        self.warehouse = warehouse
        self.files_per_batch = files_per_batch
        if self.key:
            self.table = warehouse.keyed_table("live", self.name, self.schema, self.key)
        else:
            self.table = warehouse.table("live", self.name, self.schema)

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, with an optional trigger interval such as ``"1 hour"``."""
        writer = self.source().writeStream.foreachBatch(self._apply_once)
        return with_trigger(writer, interval).start(
            checkpointLocation=self.table.checkpoint
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        await_queries(self.start())

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def bronze(self, table_name: str) -> DataFrame:
        """Read a bronze table as a stream."""
        spark = self.warehouse.spark
        bronze_dir = self.warehouse.bronze_dir
        return stream_table(spark, bronze_dir, table_name, self.files_per_batch)

    def ledger(self, schema: StructType) -> Table:
        """Return the append-only state table of rows that later batches may need."""
        return self.table.companion("ledger", schema)

    def record(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append a batch to the ledger and return the prior rows and the newly stored rows."""
        ledger = self.ledger(batch_df.schema)
        ledger.append(batch_df, batch_id)
        return ledger.read(before=batch_id), ledger.read_added([batch_id])

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.holds_batch(batch_id):
            self.apply(batch_df, batch_id)
