"""Register the serving tables under stable names so that applications can query the latest build with plain SQL.

Each name is a Spark catalog view over the Parquet directories of one committed table. A view is switched atomically
to the next build after that build commits, so readers always see a complete table.
"""

from collections.abc import Collection

from skillweave.concurrency import map_concurrently
from skillweave.functions.sql import identifier, quoted
from skillweave.model import SERVING_TABLES
from skillweave.storage import files
from skillweave.storage.store import Store


def register_serving_views(store: Store, namespace: str) -> None:
    """Register a ``<namespace>.<table>`` view for each serving table stored now or later via this store instance.

    No data is built or copied. With a metastore the views persist across sessions; without one, each new session must
    call this again.
    """
    spark = store.spark
    location = files.qualify_path(spark, f"{store.root}/namespaces/{namespace}")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {identifier(namespace)} LOCATION {quoted(location)}"
    )

    def create_or_alter_view(table: str) -> None:
        view_name = f"{identifier(namespace)}.{table}"
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {_build_table_query(store, table)}"
        )

    def refresh_views(tables: Collection[str]) -> None:
        map_concurrently(
            create_or_alter_view, [table for table in SERVING_TABLES if table in tables]
        )

    refresh_views(store)
    store.after_commit(refresh_views)


def _build_table_query(store: Store, table: str) -> str:
    """Build a standalone Spark SQL query for the table's committed rows. The empty first branch defines the schema."""
    columns = store.files_of(table).columns
    typed_nulls = ", ".join(
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in columns.items()
    )
    quoted_paths = (
        identifier(files.qualify_path(store.spark, path)) for path in store.paths(table)
    )
    scans = (
        f"SELECT {', '.join(columns)} FROM parquet.{quoted_path}"
        for quoted_path in quoted_paths
    )
    return " UNION ALL ".join([f"SELECT {typed_nulls} WHERE false", *scans])
