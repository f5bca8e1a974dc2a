"""Reconciliation and analysis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishflow.plans import accounts, activity, histories
from dishflow.plans import reports as R
from dishflow.plans.feeds import page_completeness
from dishflow.queries.warehouse import _src, _wh

# Run date used by the window report when none is given (a Monday).
DEFAULT_RUN_DATE = "2025-03-10"
# Responses fetched before this instant form the earlier ledger of the restatement report.
DEFAULT_RESTATEMENT_CUTOFF = "2025-04-07 00:00:00"


def closed_orders_without_bonus(spark: SparkSession, root: str) -> DataFrame:
    """Closed orders missing from the settlement because no payment matched."""
    return R.closed_orders_without_bonus(_wh(spark, root))


def closed_orders_without_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Closed orders that no valid delivery names."""
    return R.closed_orders_without_delivery(_wh(spark, root))


def deliveries_of_cancelled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Delivery facts of orders whose latest status is cancelled."""
    return R.deliveries_of_cancelled_orders(_wh(spark, root))


def product_price_variants(spark: SparkSession, root: str) -> DataFrame:
    """Products seen with several names, prices or restaurants, and the price chosen."""
    return R.product_price_variants(_wh(spark, root))


def duplicate_bonus_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Orders named by several bonus transactions, and which one the sales keep."""
    return R.duplicate_bonus_transactions(_src(spark, root).bonus_outbox)


def courier_renames(spark: SparkSession, root: str) -> DataFrame:
    """Couriers whose name changed between responses."""
    return R.courier_renames(_src(spark, root).courier_feed)


def timestamp_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Seconds in which several orders were placed."""
    return R.timestamp_collisions(_src(spark, root).order_docs)


def weekly_delivery_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each weekly response against the deliveries of its requested week."""
    return R.weekly_delivery_windows(_src(spark, root).delivery_feed)


def delivery_window_fetch(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Deliveries a weekly run on ``run_date`` requests."""
    return R.delivery_window_fetch(_src(spark, root).delivery_feed, run_date)


def feed_page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each API response was read completely, page by page."""
    src = _src(spark, root)
    return page_completeness(src.courier_feed, "couriers").unionByName(
        page_completeness(src.delivery_feed, "deliveries"))


def late_order_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose final status came a day or more after placement."""
    return R.late_order_restatements(_src(spark, root).order_docs)


def approx_distinct_users_restaurant_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per restaurant and month of closed orders."""
    return R.approx_distinct_users(_wh(spark, root))


def approx_delivery_sum_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery sums per courier and month."""
    return R.approx_delivery_sum_quantiles(_wh(spark, root))


def ledger_restated_months(spark: SparkSession, root: str,
                           cutoff: str = DEFAULT_RESTATEMENT_CUTOFF) -> DataFrame:
    """Courier-months whose pay changes once later responses are included."""
    return R.ledger_restated_months(_src(spark, root), cutoff)


def menu_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Ordered items differing from the restaurant menu in force at placement."""
    src = _src(spark, root)
    return R.menu_price_drift(src.order_docs, src.restaurant_docs)


def loyalty_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Each loyalty account's tier over time, to check bonus shares against the tier then in force."""
    src = _src(spark, root)
    return histories.rank_history(src.bonus_outbox, src.rank_tiers)


def restaurant_menu_history(spark: SparkSession, root: str) -> DataFrame:
    """Every dish's name, price and category over time from all restaurant document versions."""
    return histories.menu_history(_src(spark, root).restaurant_docs)


def order_margin(spark: SparkSession, root: str) -> DataFrame:
    """What each order brought in, what is owed for it, and what the marketplace keeps."""
    return accounts.order_margin(_wh(spark, root))


def settlement_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Items of closed orders by restaurant and month: settled, or why not."""
    return accounts.settlement_gaps(_wh(spark, root))


def bonus_grant_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bonuses granted on orders against what the account's tier then allowed."""
    return accounts.bonus_grant_audit(_wh(spark, root))


def courier_work_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each courier's unbroken working periods, with deliveries and the most open at once."""
    return activity.courier_work_periods(_src(spark, root).delivery_feed)


def order_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """How long orders stay in each status, by restaurant and month of placement."""
    return activity.order_stage_times(_src(spark, root).order_docs)


def order_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders on whose money the order store, the loyalty database and the courier service disagree."""
    return accounts.order_amount_reconciliation(_wh(spark, root))
