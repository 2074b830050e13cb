"""Co-partitioning, so that aggregations, joins and sorts on the same key reuse one shuffle.

Partitioning by a key avoids later shuffles on it, but a hot key would overload a single task.
Rows with hot keys are therefore split off, to be aggregated in stages across many tasks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline_outer, lit, pmod, struct, xxhash64

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name

# An inner join on a single column to a table with few rows per key.
Join = Callable[[DataFrame, DataFrame, str], DataFrame]

# Number of hash buckets used to detect key skew. A bucket is skewed if its row count exceeds
# both _FEW_ROWS and _SKEW_FACTOR times the mean bucket size.
_BUCKETS = 4096
_FEW_ROWS = 100_000
_SKEW_FACTOR = 8


class CopartitionedTables(NamedTuple):
    """Several ``tables`` filtered to the same subset of keys, and the ``join`` to use on them."""

    tables: list[DataFrame]
    join: Join


def copartition(tables: Sequence[DataFrame], key: str) -> list[CopartitionedTables]:
    """Co-partition ``tables`` by ``key``, splitting any hot keys into a second group.

    Eagerly scans the keys to detect skew. Null is treated as a regular key value.
    """
    bucket = pmod(xxhash64(key), lit(_BUCKETS))
    bucket_sizes = dict(
        union_by_name(rows.select(key) for rows in tables)
        .groupBy(bucket)
        .count()
        .collect()
    )
    skew_threshold = max(
        _FEW_ROWS, _SKEW_FACTOR * sum(bucket_sizes.values()) / _BUCKETS
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return [
            CopartitionedTables(
                [_repartition_by_key(rows, key) for rows in tables], _sort_merge_join
            )
        ]
    is_skewed = bucket.isin(skewed_buckets)
    return [
        CopartitionedTables(
            [_repartition_by_key(rows.filter(~is_skewed), key) for rows in tables],
            _sort_merge_join,
        ),
        CopartitionedTables([rows.filter(is_skewed) for rows in tables], lookup),
    ]


def _repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    # Packing prevents column pruning, so all branches of a plan reuse the same shuffle.
    packed = array(struct(*rows.drop(key).columns)).alias("_packed")
    repartitioned = rows.select(key, packed).repartition(key)
    return repartitioned.select(key, inline_outer("_packed")).select(*rows.columns)


def _sort_merge_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return rows.join(table.hint("merge"), key)
