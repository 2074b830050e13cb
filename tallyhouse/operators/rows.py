"""Helpers for building DataFrames from other DataFrames or from literal values."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty ones."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a single-partition DataFrame from a few rows without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    records_json = lit(json.dumps(records, default=datetime.isoformat))
    parsed = from_json(records_json, ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return literal_table(spark, [], schema).limit(0)
