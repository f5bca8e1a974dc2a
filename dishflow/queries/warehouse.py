"""Staging, warehouse and mart tables computed over the raw sources from empty state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishflow.plans import staging as S
from dishflow.plans.model import Warehouse
from dishflow.session import ensure_utc
from dishflow.sources import SourceTables


def _src(spark: SparkSession, root: str) -> SourceTables:
    ensure_utc(spark)
    return SourceTables(spark, root)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(_src(spark, root))


def canonical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct order document version as canonical JSON text."""
    return S.canonical_documents(_src(spark, root).order_docs)


def load_dm_users(spark: SparkSession, root: str) -> DataFrame:
    """User dimension: latest version of each user with a name and a login."""
    return _wh(spark, root).dm_users


def load_dm_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant dimension: latest named version, active from its update time, open-ended."""
    return _wh(spark, root).dm_restaurants


def load_dm_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every order's placement time, one row per order."""
    return _wh(spark, root).dm_timestamps


def load_dm_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: one row per dish id, from the latest variant seen in orders."""
    return _wh(spark, root).dm_products


def load_dm_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order dimension: latest status of every order whose restaurant and user are known."""
    return _wh(spark, root).dm_orders


def load_fct_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales facts: items of non-cancelled known orders matched to bonus payments."""
    return _wh(spark, root).fct_product_sales


def load_dm_couriers(spark: SparkSession, root: str) -> DataFrame:
    """Courier dimension: latest valid name per courier."""
    return _wh(spark, root).dm_couriers


def load_dm_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivery dimension: valid deliveries resolved to courier, order and order second."""
    return _wh(spark, root).dm_deliveries


def load_fct_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivery facts: rating, order sum and tip per resolved delivery."""
    return _wh(spark, root).fct_deliveries


def flatten_order_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of each order's latest version, with its position."""
    return _wh(spark, root).order_items


def flatten_bonus_payments(spark: SparkSession, root: str) -> DataFrame:
    """One row per product payment of each readable bonus transaction."""
    return _wh(spark, root).bonus_payments


def settlement_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily amount owed to each restaurant for its closed orders."""
    return _wh(spark, root).settlement_report


def courier_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Monthly courier pay by rating tier, per-delivery minimum and tips."""
    return _wh(spark, root).courier_ledger
