"""Publish warehouse tables as persistent views, readable by any session that shares the catalog.

Each layer is a namespace and each table is a view over its committed writes. The warehouse records
its published prefixes, and every job refreshes the views once its writes complete.
"""

from collections.abc import Collection

from pyspark.sql.types import StructType

from tallyhouse.schemas import BRONZE, LAYERS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import bronze, files
from tallyhouse.sources.tables import KeyedTable, Table
from tallyhouse.sources.warehouse import Warehouse

_LAYER_BY_TABLE = {name: layer for layer, tables in LAYERS.items() for name in tables}


def publish(warehouse: Warehouse, prefix: str) -> None:
    """Publish all tables as ``<prefix>_<layer>.<table>``. This operation is idempotent."""
    if not prefix.isidentifier():
        raise ValueError(f"{prefix!r} cannot begin the name of a namespace.")
    warehouse.create_tables()
    files.make_folder(
        warehouse.spark, files.join_path(_catalog_folder(warehouse), prefix)
    )
    republish(warehouse)


def republish(warehouse: Warehouse, tables: Collection[str] = _LAYER_BY_TABLE) -> None:
    """Refresh the warehouse's published views, if any, to read its current data.

    Only the warehouse's location is needed, so this also recreates the views in a new catalog.
    """
    spark = warehouse.spark
    prefix_dirs = files.glob_paths(
        spark, files.join_path(_catalog_folder(warehouse), "*")
    )
    if not prefix_dirs or not warehouse.is_newest():
        return
    for prefix_dir in prefix_dirs:
        prefix = prefix_dir.rpartition("/")[2]
        for layer in LAYERS:
            location = (
                files.join_path(prefix_dir, layer)
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {prefix}_{layer} LOCATION '{location}'"
            )

        def create_or_alter_view(name: str, prefix: str = prefix) -> None:
            view = published_name(prefix, name)
            command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
            spark.sql(f"{command} VIEW {view} AS {_view_sql(warehouse, name)}")

        run_concurrently(spark, create_or_alter_view, tables)


def published_name(prefix: str, table: str) -> str:
    """Return the qualified name of a table's published view."""
    return f"{prefix}_{_LAYER_BY_TABLE[table]}.{table}"


def _catalog_folder(warehouse: Warehouse) -> str:
    return files.join_path(warehouse.root, "catalog")


def _view_sql(warehouse: Warehouse, name: str) -> str:
    if name not in BRONZE:
        return _versioned_view_sql(warehouse.stored(name))
    table_dir = bronze.table_path(warehouse.bronze_dir, name)
    if not any(
        path.endswith(".parquet")
        for path, _, _ in files.walk(warehouse.spark, table_dir)
    ):
        return _empty_view_sql(BRONZE[name])
    source = _parquet_table_ref(files.qualify_path(warehouse.spark, table_dir))
    return f"SELECT {', '.join(BRONZE[name].names)} FROM {source} WITH (recursiveFileLookup = true)"


def _versioned_view_sql(table: Table) -> str:
    """Build the SQL equivalent of ``Table.read``."""
    sources = [_parquet_table_ref(version.path) for version in table.live_versions()]
    if not sources:
        return _empty_view_sql(table.schema)
    selects = [
        f"SELECT *, {index} AS _layer FROM {source}"
        for index, source in enumerate(sources)
    ]
    query = f"SELECT {', '.join(table.schema.names)} FROM ({' UNION ALL '.join(selects)}) AS written"
    if isinstance(table, KeyedTable) and selects[1:]:
        join_condition = " AND ".join(
            f"written.{key} <=> later.{key}" for key in table.key
        )
        query += f" ANTI JOIN ({' UNION ALL '.join(selects[1:])}) AS later"
        query += f" ON {join_condition} AND written._layer < later._layer"
    return query


def _empty_view_sql(schema: StructType) -> str:
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"SELECT {', '.join(nulls)} WHERE false"


def _parquet_table_ref(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"
