"""Register published tables as views for SQL and BI tools that share the session's catalog."""

from __future__ import annotations

from tillhouse.sources.store import TableStore


def register_views(store: TableStore, database: str) -> None:
    """Create or replace one view per table in `database`, backed by the table's latest published files.

    The store's tables must not link to external files; use `TableStore.compact` to copy those into the store.
    """
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, table in store.tables.items():
        if store.version(name).linked:
            raise ValueError(f"{name} links to files outside {store.root}")
        typed_nulls = ", ".join(
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
        )
        relative_paths = ",".join(
            path.removeprefix(f"{store.root}/") for path in store.paths(name)
        )
        parquet_source = f"parquet.`{store.files.absolute(store.root)}/{{{relative_paths}}}` WITH (recursiveFileLookup = true)"
        view_sql = (
            f"SELECT {', '.join(table.columns)} FROM {parquet_source}"
            if relative_paths
            else f"SELECT {typed_nulls} WHERE false"
        )
        store.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {view_sql}")
