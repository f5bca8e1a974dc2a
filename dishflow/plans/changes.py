"""Changes of the warehouse since a past close, for copies and dashboards that follow it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishflow.operators.changes import keyed_changes
from dishflow.operators.store import TableStore
from dishflow.plans.model import Warehouse

# Key columns of every warehouse table.
TABLE_KEYS = {
    "dm_users": ["user_id"],
    "dm_restaurants": ["restaurant_id"],
    "dm_timestamps": ["order_key"],
    "dm_products": ["product_id"],
    "dm_orders": ["order_key"],
    "fct_product_sales": ["order_key", "product_key"],
    "dm_couriers": ["courier_id"],
    "dm_deliveries": ["delivery_key"],
    "fct_deliveries": ["delivery_key"],
}


# Steps that several of these tables start from, in the order in which they build on each other.
SHARED = ("orders", "dm_couriers", "dm_orders", "resolved_deliveries")


def _write_shared(store: TableStore, state: str, warehouse: Warehouse) -> None:
    """Compute the shared steps once; the tables of ``warehouse`` then read what was written."""
    for name in SHARED:
        store.write(f"{name}_{state}", getattr(warehouse, name))
        setattr(warehouse, name, store.read(f"{name}_{state}"))


def write_changes(store: TableStore, old: Warehouse, new: Warehouse) -> DataFrame:
    """Write ``<table>_changes`` for every warehouse table and list all changes.

    Each written table holds the new values of added and changed rows, and the keys of removed ones, so a
    follower applies it without reading the warehouse. Generated ids are not compared and not written.
    The list has ``table_name, row_key, change, changed_columns``.
    """
    _write_shared(store, "old", old)
    _write_shared(store, "new", new)
    listed = []
    for name, keys in TABLE_KEYS.items():
        store.write(f"{name}_changes", keyed_changes(getattr(old, name), getattr(new, name), keys, ["id"]))
        listed.append(store.read(f"{name}_changes").select(
            F.lit(name).alias("table_name"), F.array(*[F.col(k).cast("string") for k in keys]).alias("row_key"), "change", "changed_columns"))
    return reduce(DataFrame.unionByName, listed)
