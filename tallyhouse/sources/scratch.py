"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, lets several branches of a plan reuse it without
recomputation, gives the planner accurate size statistics, and protects against executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files
from tallyhouse.sources.compression import compressed_writer


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        root = sc.getCheckpointDir()
    return files.join_path(
        root, "tallyhouse", sc.applicationId, f"{prefix}-{uuid.uuid4().hex}"
    )


class _MaterializedFrame:
    """A DataFrame materialized as Parquet in its own scratch directory."""

    def __init__(self, rows: DataFrame, compact: bool = False):
        spark = rows.sparkSession
        self._folder = scratch_folder(spark, "result")
        (compressed_writer(rows) if compact else rows.write).parquet(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)

    def keep(self) -> DataFrame:
        """Return the DataFrame and retain its files until the application exits."""
        fs, path = files.resolve(self.rows.sparkSession, self._folder)
        fs.deleteOnExit(path)
        return self.rows

    def discard(self) -> None:
        fs, path = files.resolve(self.rows.sparkSession, self._folder)
        fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and return a scan of the result, kept until the application exits."""
    return _MaterializedFrame(rows).keep()


@contextmanager
def materialized(rows: DataFrame, *, compact: bool = False) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up when the block exits so streams do not accumulate files.

    ``compact`` uses the same compression as warehouse tables, which helps for ID-heavy data.
    """
    frame = _MaterializedFrame(rows, compact)
    try:
        yield frame.rows
    finally:
        frame.discard()


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    settled: Callable[[DataFrame], bool],
    max_steps: int = 200,
) -> DataFrame:
    """Apply ``step`` until ``settled`` is true, materializing each state and deleting the previous.

    Raises ``RuntimeError`` instead of returning a partial result if the iteration does not
    converge within ``max_steps``.
    """
    current = _MaterializedFrame(step(state))
    for _ in range(max_steps):
        if settled(current.rows):
            return current.keep()
        previous = current
        current = _MaterializedFrame(step(current.rows))
        previous.discard()
    raise RuntimeError(f"The iteration has not settled after {max_steps} steps.")
