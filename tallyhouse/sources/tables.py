"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new version directory and is committed once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten or deleted, so an interrupted job leaves the table unchanged and
concurrent readers are unaffected. Streams use the batch ID as the version number, which makes a
replayed batch a no-op.

Concurrent writers to the same table are not supported.
"""

import uuid
from collections.abc import Container, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_null_safe, filter_by_keys
from tallyhouse.operators.rows import empty_table, union_by_name
from tallyhouse.sources import files
from tallyhouse.sources.compression import compressed_writer

COMPACTION_THRESHOLD = 256

_FULL_VERSION = "full"
_INCREMENTAL_VERSION = "added"


class Version(NamedTuple):
    """Metadata for a committed write."""

    number: int
    replaces_all: bool
    label: str
    path: str


@dataclass
class Table:
    """A versioned table that supports appends and full overwrites.

    Attributes:
        schema: If omitted, it is inferred from the data files, so reads fail until some exist.
        max_parts: The table is compacted when the number of active versions exceeds this limit.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    max_parts: int | None = None

    @property
    def checkpoint(self) -> str:
        """The streaming checkpoint location, stored with the table to keep the two in sync."""
        return files.join_path(self.path, "_checkpoint")

    def companion(self, name: str, schema: StructType | None = None) -> "Table":
        """Return an auxiliary table stored under this table's directory."""
        return Table(
            self.spark,
            files.join_path(self.path, f"_{name}"),
            schema,
            COMPACTION_THRESHOLD,
        )

    def versions(self) -> list[Version]:
        """List all committed versions, oldest first."""
        committed = []
        for marker in files.glob_paths(
            self.spark, files.join_path(self.path, "v*", "_SUCCESS")
        ):
            folder = marker.rpartition("/")[0]
            number, kind, label, _attempt = folder.rpartition("/v")[2].split("-")
            committed.append(Version(int(number), kind == _FULL_VERSION, label, folder))
        return sorted(committed)

    def live_versions(self, before: int | None = None) -> list[Version]:
        """List the versions in the current snapshot, or the one preceding version ``before``."""
        active: list[Version] = []
        for version in self.versions():
            if before is not None and version.number >= before:
                break
            if version.replaces_all:
                active.clear()
            active.append(version)
        return active

    def superseded(self) -> list[str]:
        """List the directories new readers no longer need, which a retention policy can expire."""
        versions = self.versions()
        return [
            version.path
            for version in versions[: len(versions) - len(self.live_versions())]
        ]

    def next_version(self) -> int:
        """Return the version number following the latest commit."""
        return max((version.number + 1 for version in self.versions()), default=0)

    def holds_batch(self, batch_id: int) -> bool:
        """Check whether a micro-batch is already committed. Only the latest can be replayed."""
        latest_version = self.next_version() - 1
        if batch_id < latest_version:
            raise RuntimeError(
                f"{self.path} is ahead of its checkpoint. Reset the two together."
            )
        return batch_id == latest_version

    def label(self) -> str:
        """Return the alphanumeric label of the latest committed version."""
        return "".join(version.label for version in self.versions()[-1:])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding version ``before``."""
        return self._scan(self.live_versions(before))

    def read_added(self, version_numbers: Container[int]) -> DataFrame:
        """Read the rows appended or upserted in the given versions."""
        incremental = [
            version for version in self.versions() if not version.replaces_all
        ]
        return self._scan(
            [version for version in incremental if version.number in version_numbers]
        )

    def append(
        self, rows: DataFrame, version: int | None = None, label: str = ""
    ) -> None:
        """Append rows, unless ``version`` is already committed."""
        self._write(rows, version, replaces_all=False, label=label)
        if self.max_parts and len(active := self.live_versions()) > self.max_parts:
            self.replace(self.read(), active[-1].number, label)

    def replace(
        self, rows: DataFrame, version: int | None = None, label: str = ""
    ) -> None:
        """Replace the table's contents, unless ``version`` is already committed."""
        self._write(rows, version, replaces_all=True, label=label)

    def _write(
        self, rows: DataFrame, number: int | None, replaces_all: bool, label: str
    ) -> None:
        if label and not label.isalnum():
            raise ValueError(
                f"A version label holds only letters and digits, not {label!r}."
            )
        self.schema = self.schema or rows.schema
        if number is None:
            if files.exists(self.spark, self.checkpoint):
                raise RuntimeError(
                    f"{self.path} is fed by a stream, which numbers its writes."
                )
            number = self.next_version()
        elif any(version[:2] == (number, replaces_all) for version in self.versions()):
            return
        kind = _FULL_VERSION if replaces_all else _INCREMENTAL_VERSION
        folder = files.join_path(
            self.path, f"v{number:08d}-{kind}-{label}-{uuid.uuid4().hex[:8]}"
        )
        writer = compressed_writer(rows.to(self.schema.toNullable()))
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if self.schema is None:
            self.schema = self.spark.read.parquet(self.versions()[-1].path).schema
        if not versions:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )


@dataclass(kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table in which new rows replace all older rows with the same ``key``.

    An upsert writes only the changed rows. Reads drop superseded rows with an anti join against
    the changed keys, a set that ``max_parts`` keeps small. Key comparison is null-safe.
    """

    key: Sequence[str]
    max_parts: int = 16

    def read(self, before: int | None = None) -> DataFrame:
        layers = self._layers(before)
        return self._unreplaced(union_by_name(layers), layers[1:])

    def read_matching(self, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read rows matching ``keys_df`` on ``columns``. Assumes it has few rows per key."""
        layers = self._layers()
        return self._unreplaced(
            filter_by_keys(union_by_name(layers), keys_df, columns), layers[1:]
        )

    def upsert(
        self, rows: DataFrame, version: int | None = None, label: str = ""
    ) -> None:
        """Upsert rows by key, unless ``version`` is already committed."""
        self.append(rows, version, label)

    def _layers(self, before: int | None = None) -> list[DataFrame]:
        version_dfs = [self._scan([version]) for version in self.live_versions(before)]
        indexed_dfs = enumerate(version_dfs or [self._scan([])])
        return [df.withColumn("_layer", lit(index)) for index, df in indexed_dfs]

    def _unreplaced(self, rows: DataFrame, upserts: Sequence[DataFrame]) -> DataFrame:
        if upserts:
            changed_keys = (
                union_by_name(upserts)
                .groupBy(*self.key)
                .agg(F.max("_layer").alias("_newest"))
            )
            is_superseded = col("_layer") < col("_newest")
            rows = join_null_safe(rows, changed_keys, self.key, "anti", is_superseded)
        return rows.drop("_layer")
