"""Read a Parquet export of the shop's database using the operational model's table names."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import to_date
from tillhouse.model.feeds import ADDRESS_COLUMNS, PERSON_COLUMNS
from tillhouse.model.operational import LOOKUPS
from tillhouse.model.spec import PERCENT, PRICE, TIMESTAMP, plain_table
from tillhouse.session import apply_default_settings
from tillhouse.sources.files import FileSystem
from tillhouse.sources.tables import read_table, table_path

# Default export timestamp, which jobs can override. Also used for the warehouse's initial load.
SNAPSHOT_TIME = datetime(2025, 10, 1)

_LOOKUPS = plain_table(
    "oltp_lookups",
    lookup_id="bigint",
    kind="string",
    name="string",
    parent_id="bigint",
    description="string",
)
_USERS = plain_table(
    "oltp_users",
    user_id="bigint",
    **dict.fromkeys(("email", *PERSON_COLUMNS, *ADDRESS_COLUMNS), "string"),
)

# Maps each logical table name to its exported table. The export combines the five lookup tables into one
# and denormalizes addresses into the users table.
EXPORTED_TABLES = {
    "lookups": _LOOKUPS,
    **{table.name: _LOOKUPS for table in LOOKUPS.values()},
    "customers": _USERS,
    "users": _USERS,
    "addresses": _USERS,
    "promotions": plain_table(
        "oltp_promotions",
        promotion_id="bigint",
        code="string",
        discount_percent=PERCENT,
        start_date="date",
        end_date="date",
        is_active="boolean",
    ),
    "products": plain_table(
        "oltp_products",
        product_id="bigint",
        sku="string",
        name="string",
        category_id="bigint",
        brand_id="bigint",
        description="string",
        price=PRICE,
        availability_status_id="bigint",
    ),
    "orders": plain_table(
        "oltp_orders",
        order_id="bigint",
        user_id="bigint",
        created_at=TIMESTAMP,
        payment_method_id="bigint",
        order_status_id="bigint",
        promotion_id="bigint",
        total_amount=PRICE,
    ),
    "order_details": plain_table(
        "oltp_order_details",
        order_detail_id="bigint",
        order_id="bigint",
        product_id="bigint",
        quantity="int",
    ),
}

_KIND_BY_TABLE = {table.name: kind for kind, table in LOOKUPS.items()}


class Snapshot:
    """Reader for the export in `folder`. Tables were exported separately, so referential integrity is not guaranteed.

    `snapshot["customers"]` returns users with their addresses. Reports and warehouse loaders accept either a
    snapshot or a loaded `Database`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_default_settings(spark)
        self.folder = folder
        self._files = FileSystem(spark)

    def __getitem__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.folder, EXPORTED_TABLES[name])
        if name in _KIND_BY_TABLE:
            return df.filter(f"kind = '{_KIND_BY_TABLE[name]}'").withColumnRenamed(
                "lookup_id", f"{_KIND_BY_TABLE[name]}_id"
            )
        if name == "addresses":
            return df.select(*ADDRESS_COLUMNS).distinct()
        return df

    def dated_orders(self) -> DataFrame:
        """Return orders with a non-null `created_at`, adding its date as `order_date`."""
        return (
            self["orders"]
            .filter("created_at IS NOT NULL")
            .withColumn("order_date", to_date("created_at"))
        )

    def dated_lines(self) -> DataFrame:
        """Return order lines inner-joined to `dated_orders`."""
        return self["order_details"].join(self.dated_orders(), "order_id")

    def bookmark(self, name: str) -> None:
        """Return None, since snapshots do not support change tracking."""

    def has(self, name: str) -> bool:
        return name in EXPORTED_TABLES and self._files.exists(self.path(name))

    def path(self, name: str) -> str:
        return table_path(self.folder, EXPORTED_TABLES[name])
