"""Data-quality checks over the raw sources and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishflow.plans import checks as C
from dishflow.queries.warehouse import _src, _wh


def check_delivery_contract(spark: SparkSession, root: str) -> DataFrame:
    """Delivery response rows breaking the delivery contract, one row per broken rule."""
    return C.check_delivery_contract(_src(spark, root).delivery_feed)


def check_courier_contract(spark: SparkSession, root: str) -> DataFrame:
    """Courier response rows that are unreadable or lack an id or a name."""
    return C.check_courier_contract(_src(spark, root).courier_feed)


def check_bonus_event_contract(spark: SparkSession, root: str) -> DataFrame:
    """Bonus transactions whose payload cannot feed the sales fact."""
    return C.check_bonus_event_contract(_src(spark, root).bonus_outbox)


def check_order_doc_contract(spark: SparkSession, root: str) -> DataFrame:
    """Order document versions with missing references or bad item lines."""
    return C.check_order_doc_contract(_src(spark, root).order_docs)


def check_ledger_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Courier ledger rows breaking each declared range rule."""
    return C.check_ledger_ranges(_wh(spark, root).courier_ledger)


def check_rank_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty tiers with a negative percent or threshold."""
    return C.check_rank_ranges(_src(spark, root).rank_tiers)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated where the sources must keep them unique."""
    return C.check_unique_keys(_src(spark, root))


def check_delivery_references(spark: SparkSession, root: str) -> DataFrame:
    """Valid deliveries pointing at an unknown courier, order or order second."""
    wh = _wh(spark, root)
    return C.check_delivery_references(wh.latest_deliveries, wh.dm_couriers, wh.dm_orders, wh.dm_timestamps)


def quarantine_delivery_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery response row marked valid or quarantined with its first broken rule."""
    return C.quarantine_delivery_feed(_src(spark, root).delivery_feed)


def conform_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery response row cast to the declared delivery schema."""
    return C.conform_deliveries(_src(spark, root).delivery_feed)


def orphan_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders held back from the order dimension, with the missing references."""
    wh = _wh(spark, root)
    return C.orphan_orders(wh.orders, wh.dm_restaurants, wh.dm_users, wh.dm_orders)


def check_user_restaurant_docs(spark: SparkSession, root: str) -> DataFrame:
    """Users and restaurants left out of the warehouse for a missing field, with their orders."""
    wh = _wh(spark, root)
    return C.incomplete_documents(wh.users, wh.restaurants, wh.orders)
