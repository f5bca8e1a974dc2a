"""Courier pay corrections: what today's ledger owes beyond what was paid out.

A month is paid out once, some days after its end, from what was known by then. Ratings, deliveries and
orders that arrive or change later alter the ledger; the difference is posted as correction lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishflow.functions.time import trunc_second
from dishflow.operators.latest import known_by
from dishflow.operators.store import TableStore
from dishflow.plans import warehouse as W
from dishflow.plans.marts import courier_ledger_rows, courier_month_sums
from dishflow.plans.staging import readable_objects

GRAIN = ["courier_key", "settlement_year", "settlement_month"]
# Ledger measures that are corrected, and the names of their differences.
DIFFERENCES = {"orders_count": "orders_count_diff", "courier_order_sum": "courier_order_diff",
               "courier_tips_sum": "courier_tips_diff", "courier_reward_sum": "adjustment_sum"}
LINES_TABLE = "courier_payout_adjustments"


def payout_time(ts: Column, day: int = 10) -> Column:
    """When the month of ``ts`` is paid out: on ``day`` of the next month at 00:00."""
    return (F.add_months(F.trunc(ts, "month"), 1) + F.lit(day - 1)).cast("timestamp_ntz")


def paid_ledger(src, payout_day: int = 10) -> DataFrame:
    """The courier ledger of every month as it stood when that month was paid out.

    Every row counts up to the payout of the month it falls in, so all months are one plan: each document or response
    is compared with the deadlines of the deliveries that need it.
    """
    def deadline(ts: str) -> Column:
        return payout_time(F.col(ts), payout_day).alias("known_by")

    feed = readable_objects(src.delivery_feed, "delivery_id").select("fetched_at", "page_offset", "body", "object_id")
    typed = W.delivery_objects(feed).withColumn("ts", trunc_second(F.col("order_ts")))
    rows = typed.where(F.col("delivery_id").isNotNull()).select(
        "delivery_id", "fetched_at", "page_offset", "body", "is_valid", "ts", "order_id", "courier_id", "rate", "sum", "tip_sum")
    asked = rows.where("ts is not null").select("delivery_id", deadline("ts")).distinct()
    latest = known_by(rows, asked, ["delivery_id"], "fetched_at", [F.desc("fetched_at"), F.desc("page_offset"), F.desc("body")])
    deliveries = latest.where(F.col("is_valid") & (F.col("known_by") == payout_time(F.col("ts"), payout_day)))

    couriers = W.valid_couriers(src.courier_feed).groupBy(F.col("object_id").alias("courier_id")).agg(F.min("fetched_at").alias("first_seen"))
    deliveries = deliveries.join(couriers, "courier_id").where("first_seen < known_by")

    # Orders that deliveries name, and orders that could have been placed in a delivery's second.
    docs = src.order_docs.select("_id", "date", "update_ts", F.col("restaurant.id").alias("restaurant"), F.col("user.id").alias("user"))
    asked = deliveries.select(F.col("order_id").alias("_id"), "known_by").union(docs.select("_id", deadline("date"))).distinct()
    orders = known_by(docs, asked, ["_id"], "update_ts", [F.desc("update_ts")])
    seconds = orders.select(F.col("date").alias("ts"), "known_by")
    for column, source, needed in (("restaurant", src.restaurant_docs, ["name"]), ("user", src.user_docs, ["name", "login"])):
        complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in needed])
        versions = source.select(F.col("_id").alias(column), F.col("update_ts").alias("version"), complete.alias("complete"))
        orders = orders.join(versions, column).where("version < known_by").groupBy("_id", "known_by", "restaurant", "user").agg(
            F.max_by("complete", "version").alias("complete")).where("complete").drop("complete")
    resolved = deliveries.join(orders.select(F.col("_id").alias("order_id"), "known_by"), ["order_id", "known_by"], "left_semi")
    resolved = resolved.join(seconds, ["ts", "known_by"], "left_semi")
    return courier_ledger_rows(courier_month_sums(resolved.select(F.col("courier_id").alias("courier_key"), "ts", "rate", "sum", "tip_sum")))


def adjustment_lines(paid: DataFrame, due: DataFrame, posted: DataFrame | None = None) -> DataFrame:
    """Lines for every courier and month whose pay in ``due`` differs from what was ``paid``.

    A courier-month missing on one side counts as zero. Lines ``posted`` before count as paid.
    """
    def side(df: DataFrame, is_paid: bool) -> DataFrame:
        sums = [(F.col(m) * (-1 if is_paid else 1)).alias(m) for m in DIFFERENCES]
        return df.select(*GRAIN, *sums, (F.col("courier_reward_sum") * int(is_paid)).alias("paid_sum"))

    both = side(due, False).unionByName(side(paid, True))
    if posted is not None:
        both = both.unionByName(side(posted.withColumnsRenamed({d: m for m, d in DIFFERENCES.items()}), True))
    sums = both.groupBy(*GRAIN).agg(*[F.sum(m).alias(m) for m in DIFFERENCES], F.sum("paid_sum").alias("paid_sum"))
    money = "decimal(14,2)"
    return sums.where("courier_reward_sum != 0").select(
        *GRAIN, F.col("orders_count").cast("long").alias("orders_count_diff"), F.col("courier_order_sum").cast(money).alias("courier_order_diff"),
        F.col("courier_tips_sum").cast(money).alias("courier_tips_diff"), F.col("paid_sum").cast(money).alias("paid_sum"),
        (F.col("paid_sum") + F.col("courier_reward_sum")).cast(money).alias("due_sum"), F.col("courier_reward_sum").cast(money).alias("adjustment_sum"))


def post_adjustments(store: TableStore, paid: DataFrame, due: DataFrame) -> int:
    """Add the lines still to be posted to the written table; returns their number.

    What earlier runs posted counts as paid, so a rerun on the same input posts nothing.
    """
    posted = store.read(LINES_TABLE)
    store.write(f"{LINES_TABLE}_new", adjustment_lines(paid, due, posted))
    new = store.read(f"{LINES_TABLE}_new")
    number = new.count()
    if number or posted is None:
        store.write(LINES_TABLE, new if posted is None else posted.unionByName(new))
    return number
