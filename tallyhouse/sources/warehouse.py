"""Storage layout for the warehouse's layers and tables."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.sources import bronze, files
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.tables import COMPACTION_THRESHOLD, KeyedTable, Table

_GENERATION_PREFIX = "generation-"


@dataclass(frozen=True)
class Warehouse:
    """A set of tables stored under one directory, along with their bronze source directory."""

    spark: SparkSession
    folder: str
    bronze_dir: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str | None = None,
        *,
        bronze_dir: str | None = None,
        reset: bool = False,
    ) -> "Warehouse":
        """Open the latest generation of the warehouse at ``root``, creating one if needed.

        Args:
            root: Any directory Spark can write to. If omitted, a temporary warehouse is created
                in the session's shared checkpoint directory.
            bronze_dir: Directory of externally loaded bronze tables to read in place.
            reset: Start a new, empty generation. Tables and streaming checkpoints are reset
                together, and the previous generation stays on disk.
        """
        root = root or scratch_folder(spark, "warehouse")
        generation = _latest_generation(spark, root)
        if reset or not generation:
            generation += 1
            files.make_folder(
                spark, files.join_path(root, f"{_GENERATION_PREFIX}{generation}")
            )
        folder = _list_generations(spark, root)[generation]
        return cls(spark, folder, bronze_dir or files.join_path(folder, "bronze"))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse. A mistyped ``root`` raises instead of creating a new one."""
        if not _latest_generation(spark, root):
            raise FileNotFoundError(f"There is no warehouse at {root}.")
        return cls.open(spark, root)

    @classmethod
    def bronze_folder(cls, spark: SparkSession, folder: str) -> str:
        """Return the bronze directory if ``folder`` is a warehouse, otherwise ``folder`` itself."""
        return (
            cls.open(spark, folder).bronze_dir
            if _latest_generation(spark, folder)
            else folder
        )

    @property
    def root(self) -> str:
        """The parent directory of all generations."""
        return self.folder.rpartition("/")[0]

    def is_newest(self) -> bool:
        """Check whether this is the latest generation."""
        return self.folder == Warehouse.open(self.spark, self.root).folder

    @contextmanager
    def next_generation(self) -> Iterator["Warehouse"]:
        """Yield an empty staging warehouse and promote it to the latest generation on success."""
        folder = files.join_path(self.root, f"draft-{uuid.uuid4().hex}")
        staging = Warehouse(self.spark, folder, files.join_path(folder, "bronze"))
        staging.create_tables()
        yield staging
        generation = _latest_generation(self.spark, self.root) + 1
        files.make_folder(
            self.spark, files.join_path(folder, f"{_GENERATION_PREFIX}{generation}")
        )

    def create_tables(self) -> None:
        """Create the layer directories and empty bronze and silver tables if they do not exist."""
        paths = [bronze.table_path(self.bronze_dir, name) for name in schemas.BRONZE]
        paths += [self.silver(name).path for name in schemas.SILVER]
        paths += [files.join_path(self.folder, "gold"), self.run_log.path]
        for path in paths:
            if not files.exists(self.spark, path):
                files.make_folder(self.spark, path)

    def table(self, layer: str, name: str, schema: StructType | None = None) -> Table:
        """Return a table by layer and name."""
        return Table(self.spark, files.join_path(self.folder, layer, name), schema)

    def keyed_table(
        self, layer: str, name: str, schema: StructType, key: Sequence[str]
    ) -> KeyedTable:
        """Return a table that supports upserts, by layer and name."""
        return KeyedTable(
            self.spark, files.join_path(self.folder, layer, name), schema, key=key
        )

    def silver(self, name: str) -> Table:
        """Return a silver table. Customer history is upserted by ID; the rest are append-only."""
        schema = schemas.SILVER[name]
        if name == "dim_customers":
            return self.keyed_table("silver", name, schema, ["customer_id"])
        return self.table("silver", name, schema)

    def gold(self, name: str) -> KeyedTable:
        """Return a gold report table, with its first column as the upsert key."""
        return self.keyed_table(
            "gold", name, schemas.GOLD[name], schemas.GOLD[name].names[:1]
        )

    def stored(self, name: str) -> Table:
        """Return a silver or gold table by name."""
        return self.silver(name) if name in schemas.SILVER else self.gold(name)

    @property
    def run_log(self) -> Table:
        """The task run log, with one row per finished task."""
        path = files.join_path(self.folder, "orchestration", "task_runs")
        return Table(self.spark, path, schemas.TASK_RUNS, COMPACTION_THRESHOLD)

    @property
    def audit_log(self) -> Table:
        """The audit log, with the table size and control total for each task in a nightly run."""
        path = files.join_path(self.folder, "orchestration", "table_audits")
        return Table(self.spark, path, schemas.TABLE_AUDITS, COMPACTION_THRESHOLD)

    def read(self, name: str) -> DataFrame:
        """Read a bronze, silver or gold table."""
        if name in schemas.BRONZE:
            return bronze.read_table(self.spark, self.bronze_dir, name)
        return self.stored(name).read()

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in [*schemas.BRONZE, *schemas.SILVER, *schemas.GOLD]:
            self.read(name).createOrReplaceTempView(name)
        self.run_log.read().createOrReplaceTempView("task_runs")


def _list_generations(spark: SparkSession, root: str) -> dict[int, str]:
    """Map generation numbers to directories, including staging directories promoted by a marker."""
    generation_dirs = files.glob_paths(
        spark, files.join_path(root, f"{_GENERATION_PREFIX}[0-9]*")
    )
    markers = files.glob_paths(
        spark, files.join_path(root, "draft-*", f"{_GENERATION_PREFIX}[0-9]*")
    )
    return {
        int(path.rpartition(_GENERATION_PREFIX)[2]): files.join_path(
            root, path.split("/")[depth]
        )
        for paths, depth in ((generation_dirs, -1), (markers, -2))
        for path in paths
    }


def _latest_generation(spark: SparkSession, root: str) -> int:
    """Return the highest generation number at ``root``, or 0 if no warehouse exists."""
    return max(_list_generations(spark, root), default=0)
