"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

import threading
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256
_BLOCK_BYTES = 4096
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "tallyhouse-llm.zip"
_ship_library_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _prepare_session(df.sparkSession)

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks, and Arrow's pool would retain freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)


def make_column_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which maps an Arrow array to one of equal length, in an Arrow UDF."""
    _prepare_session(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(apply, return_type)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Like ``make_column_udf``, but call ``func`` on one chunk of a text column at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _chunk_slices(texts, CHUNK_BYTES)]
        )

    return make_column_udf(spark, apply_in_chunks, return_type)


def chunk_text_batches(
    batches: Batches, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes of ``text``, keeping longer texts whole."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _chunk_slices(batch["text"], size))


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``func`` returns for each partition.

    The arrays are shuffled as small ``dtype`` blocks and summed in parallel. Only the final total
    is collected to the driver, regardless of the number of partitions.
    """
    block_len = _BLOCK_BYTES // np.dtype(dtype).itemsize

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array(
            [block.astype(dtype).tobytes() for block in blocks.values()], pa.binary()
        )
        return pa.record_batch(
            {"start": pa.array(list(blocks), pa.int64()), "values": values}
        )

    def deserialize_blocks(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                yield start, np.frombuffer(values.as_buffer(), dtype)

    def emit_blocks(batches: Batches) -> Batches:
        flat = func(batches).ravel()
        blocks = {i: flat[i : i + block_len] for i in range(0, len(flat), block_len)}
        yield serialize_blocks(
            {start: block for start, block in blocks.items() if block.any()}
        )

    def sum_blocks(batches: Batches) -> Batches:
        sums = defaultdict(np.float64)
        for start, block in deserialize_blocks(batches):
            sums[start] += block
        yield serialize_blocks(sums)

    schema = "start long, values binary"
    summed = map_batches(
        map_batches(df, emit_blocks, schema).repartition("start"), sum_blocks, schema
    )
    total = np.zeros(np.prod(shape))
    for start, block in deserialize_blocks(summed.toArrow().to_batches()):
        total[start : start + len(block)] = block
    return total.reshape(shape)


def _chunk_slices(texts: pa.Array, size: int) -> list[slice]:
    lengths = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    balanced_size = max(lengths.sum(), 1) / max(round(lengths.sum() / size), 1)
    chunk_ids = (np.cumsum(lengths) - lengths) // balanced_size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the user has set it, and ship the library to executors."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        # The JVM and Python each hold several copies of a batch, and Spark's default is 64 MB.
        spark.conf.set(_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it needs no installation."""
    sc = spark.sparkContext
    with _ship_library_lock:
        if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
            return
        pkg_dir = Path(__file__).parents[1]
        if not pkg_dir.is_dir():
            # Imported from an archive (e.g. via --py-files), which Spark already distributes.
            return
        # Serve the archive from Spark's own directory, which lives as long as the application.
        staging_dir = Path(SparkFiles.getRootDirectory(), "outbox")
        staging_dir.mkdir(exist_ok=True)
        with zipfile.ZipFile(staging_dir / _ARCHIVE_NAME, "w") as archive:
            for module in pkg_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(pkg_dir.parent).as_posix(), module.read_bytes()
                )
        sc.addPyFile(str(staging_dir / _ARCHIVE_NAME))
