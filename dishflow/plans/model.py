"""The whole warehouse as one lazy plan over the raw sources.

``Warehouse`` wires the pure transforms together from empty state: staged
versions are numbered, dimensions and facts derived, marts aggregated. It
reads any object that exposes the nine raw sources as DataFrames (the
Parquet exports, a time-cut view of them, or streamed snapshots), so
reports, refresh comparisons and tests reuse the same plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishflow.operators.ids import number_rows
from dishflow.operators.latest import latest_version
from dishflow.plans import marts, warehouse as W


class Warehouse:
    """Lazy warehouse tables over ``src`` (attributes ``order_docs``, ``user_docs``,
    ``restaurant_docs``, ``bonus_outbox``, ``courier_feed``, ``delivery_feed``)."""

    def __init__(self, src):
        self.src = src

    # staged latest versions, numbered like a first load
    @cached_property
    def orders(self) -> DataFrame:
        return number_rows(latest_version(self.src.order_docs), ["_id"], 1)

    @cached_property
    def users(self) -> DataFrame:
        return number_rows(latest_version(self.src.user_docs), ["_id"], 1)

    @cached_property
    def restaurants(self) -> DataFrame:
        return number_rows(latest_version(self.src.restaurant_docs), ["_id"], 1)

    # dimensions and facts
    @cached_property
    def dm_users(self) -> DataFrame:
        return W.dm_users(self.users)

    @cached_property
    def dm_restaurants(self) -> DataFrame:
        return W.dm_restaurants(self.restaurants)

    @cached_property
    def dm_timestamps(self) -> DataFrame:
        return W.dm_timestamps(self.orders)

    @cached_property
    def known_orders(self) -> DataFrame:
        return W.known_orders(self.orders, self.dm_restaurants, self.dm_users)

    @cached_property
    def dm_orders(self) -> DataFrame:
        return W.dm_orders(self.known_orders)

    @cached_property
    def order_items(self) -> DataFrame:
        return W.order_items(self.orders).drop("update_ts")

    @cached_property
    def product_variants(self) -> DataFrame:
        return W.product_variants(self.orders, self.dm_restaurants)

    @cached_property
    def dm_products(self) -> DataFrame:
        return W.with_ids(W.dm_products(self.product_variants), "product_id")

    @cached_property
    def bonus_payments(self) -> DataFrame:
        return W.bonus_payments(self.src.bonus_outbox)

    @cached_property
    def fct_product_sales(self) -> DataFrame:
        return W.fct_product_sales(self.known_orders, None, self.bonus_payments)

    @cached_property
    def dm_couriers(self) -> DataFrame:
        return W.with_ids(W.dm_couriers(self.src.courier_feed), "courier_id")

    @cached_property
    def delivery_objects(self) -> DataFrame:
        return W.delivery_objects(self.src.delivery_feed)

    @cached_property
    def latest_deliveries(self) -> DataFrame:
        return W.latest_deliveries(self.src.delivery_feed)

    @cached_property
    def resolved_deliveries(self) -> DataFrame:
        r = W.resolved_deliveries(self.latest_deliveries, self.dm_couriers, self.dm_orders, self.dm_timestamps)
        return W.with_ids(r, "delivery_key")

    @cached_property
    def dm_deliveries(self) -> DataFrame:
        return W.dm_deliveries(self.resolved_deliveries)

    @cached_property
    def fct_deliveries(self) -> DataFrame:
        return W.fct_deliveries(self.resolved_deliveries)

    # marts
    @cached_property
    def settlement_report(self) -> DataFrame:
        return marts.settlement_report(self.dm_orders, self.fct_product_sales, self.dm_restaurants)

    @cached_property
    def courier_ledger(self) -> DataFrame:
        return marts.courier_ledger(self.fct_deliveries, self.dm_couriers)


class TimeCut:
    """The raw sources as they stood before ``cutoff``: documents by update
    time, outbox rows by event time, API rows by fetch time. Tables named in
    ``whole`` are passed through uncut."""

    _TIME = {"order_docs": "update_ts", "user_docs": "update_ts", "restaurant_docs": "update_ts",
             "bonus_outbox": "event_ts", "courier_feed": "fetched_at", "delivery_feed": "fetched_at"}

    def __init__(self, src, cutoff: str, whole: tuple[str, ...] = ()):
        self._src = src
        self._cutoff = cutoff
        self._whole = set(whole)

    def __getattr__(self, name: str) -> DataFrame:
        df = getattr(self._src, name)
        col = self._TIME.get(name)
        if col is None or name in self._whole:
            return df
        return df.where(F.col(col) < F.lit(self._cutoff).cast("timestamp_ntz"))
