"""Accounts of single orders behind the payout marts: what each order leaves the marketplace,
what never reached a settlement, whether bonuses were granted by the tier in force, and
where the sources disagree on an order's money."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dishflow.functions import json as J
from dishflow.functions.money import dec, to_money
from dishflow.operators.latest import latest_per_key
from dishflow.plans import marts
from dishflow.plans import warehouse as W
from dishflow.plans.histories import DIGITS, rank_history
from dishflow.plans.joins import lookup
from dishflow.plans.model import Warehouse
from dishflow.plans.staging import latest_objects, readable_objects


def order_margin(wh: Warehouse) -> DataFrame:
    """What each settled or delivered order brought in, what restaurant and couriers get, and what remains.

    Only closed orders with sales are settled; the sales of others count as 0. A delivery is paid by
    the tier of its courier's month. Amounts are rounded once, so that restaurant and courier
    amounts add up to the settlement report and the courier ledger but for that rounding.
    """
    sales = wh.fct_product_sales.groupBy("order_key").agg(F.sum("total_sum").alias("t"), F.sum("bonus_payment").alias("b"))
    month = ["courier_key", "settlement_year", "settlement_month"]
    deliveries = wh.fct_deliveries.withColumns({"settlement_year": F.year("ts"), "settlement_month": F.month("ts")})
    tiers = marts.courier_ledger_rows(marts.courier_month_sums(wh.fct_deliveries)).select(*month, "tier")
    pay = F.lit(None)
    for k, tier in enumerate(marts.DEFAULT_TIERS):
        pay = F.when(F.col("tier") == k, F.greatest(F.col("sum") * dec(tier.share), dec(tier.minimum))).otherwise(pay)
    delivered = lookup(deliveries, tiers, month).groupBy("order_key").agg(F.sum(pay).alias("c"), F.sum("tip_sum").alias("p"))
    orders = wh.dm_orders.join(sales, "order_key", "left").join(delivered, "order_key", "left")
    settled = (F.col("order_status") == "CLOSED") & F.col("t").isNotNull()
    orders = orders.where(settled | F.col("c").isNotNull())
    t, b = (F.when(settled, F.col(c)).otherwise(dec(0)) for c in "tb")
    c, p = (F.coalesce(F.col(c), dec(0)) for c in "cp")
    fee, tips = dec(marts.PROCESSING_FEE), dec(marts.TIP_SHARE)
    return orders.select("order_key", "restaurant_key", "order_status", F.to_date("ts").alias("settlement_date"),
                         to_money(t).alias("orders_total_sum"), to_money(t * (dec(1) - fee) - b).alias("restaurant_reward_sum"),
                         to_money(c + p * tips).alias("courier_reward_sum"), to_money(t * fee - c + p * (dec(1) - tips)).alias("margin_sum"))


def settlement_gaps(wh: Warehouse) -> DataFrame:
    """Items of closed orders per restaurant, month and outcome: settled, or why they were not.

    The first that applies counts: the order is held back from the warehouse, a later item of the
    order repeats the product, or no bonus payment matches it.
    """
    closed = wh.orders.where(F.col("final_status") == "CLOSED")
    known = wh.dm_orders.select("order_key", F.lit(True).alias("known"))
    dated = closed.select(F.col("_id").alias("order_key"), "date").join(known, "order_key", "left")
    same = Window.partitionBy("order_key", "product_id")
    items = W.order_items(closed).withColumn("last", F.max("pos").over(same)).join(dated, "order_key")
    sold = wh.fct_product_sales.select("order_key", F.col("product_key").alias("product_id"), F.lit(True).alias("sold"))
    outcome = (F.when(F.col("known").isNull(), "held_back")
                .when(F.col("product_id").isNotNull() & (F.col("pos") < F.col("last")), "repeated")
                .when(F.col("sold").isNull(), "no_payment").otherwise("settled"))
    return items.join(sold, ["order_key", "product_id"], "left").groupBy(
        "restaurant_key", F.year("date").alias("settlement_year"), F.month("date").alias("settlement_month"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_key").alias("orders"),
        F.sum(F.coalesce("line_total", dec(0))).cast("decimal(20,2)").alias("amount"))


def bonus_grant_audit(wh: Warehouse) -> DataFrame:
    """The bonus granted on each order with sales, beside what the account's tier at that moment allows.

    The newest bonus transaction of the order names the account and the moment. Orders without an
    account or a tier stay, with nulls. The tier is found by an equality join: every period in a tier is
    spread over the months it covers, so that an account's orders are not compared with all its periods.
    """
    granted = wh.fct_product_sales.groupBy("order_key").agg(F.sum("total_sum").alias("t"), F.sum("bonus_grant").alias("g"))
    events = wh.src.bonus_outbox.where(F.col("event_type") == "bonus_transaction").withColumn("v", J.parse("event_value"))
    user = J.field_text(F.col("v"), "user_id")
    events = events.where(J.is_object(F.col("v"))).select(
        "id", J.field_text(F.col("v"), "order_id").alias("order_key"), F.when(user.rlike(DIGITS), user.try_cast("bigint")).alias("account_id"),
        F.col("event_ts").alias("granted_at")).where("order_key is not null")
    events = latest_per_key(events, ["order_key"], [F.desc("id")]).drop("id").withColumn("month", F.trunc("granted_at", "month"))

    last = wh.src.bonus_outbox.agg(F.max(F.to_date("event_ts"))).first()[0]
    first_month = F.trunc("active_from", "month")
    months = F.sequence(first_month, F.greatest(first_month, F.least(F.to_date("active_to"), F.lit(last).cast("date"))), F.expr("interval 1 month"))
    tiers = rank_history(wh.src.bonus_outbox, wh.src.rank_tiers).select(
        "account_id", "rank_id", "bonus_percent", "active_from", "active_to", F.explode(months).alias("month"))
    in_force = events.join(tiers, ["account_id", "month"]).where("active_from <= granted_at and granted_at < active_to").select(
        "order_key", "rank_id", "bonus_percent")
    due = to_money(F.col("t") * F.col("bonus_percent") / dec(100))
    return granted.join(events, "order_key", "left").join(in_force, "order_key", "left").select(
        "order_key", "account_id", "granted_at", "rank_id", "bonus_percent", to_money(F.col("t")).alias("total_sum"),
        to_money(F.col("g")).alias("granted_sum"), due.alias("due_sum"), to_money(F.col("g") - due).alias("excess_sum"))


def order_amount_reconciliation(wh: Warehouse) -> DataFrame:
    """Orders on whose money the order store, the loyalty database and the courier service disagree.

    ``mismatches`` names what differs: 'items' (the items' total from the cost), 'points' (the newest bonus
    transaction's payments from what the customer did not pay in money) and 'delivery' (the sums of all deliveries
    of the order from the cost). Amounts are rounded once and then compared; a missing one never differs.
    """
    def cents(amount: Column) -> Column:
        return amount.cast("decimal(20,2)")

    line = F.lit(0).cast("decimal(38,5)")
    items = F.aggregate("order_items", line, lambda total, i: (
        total + F.coalesce((i["price"] * i["quantity"]).cast("decimal(38,5)"), line)).cast("decimal(38,5)"))
    orders = wh.orders.select(F.col("_id").alias("order_key"), "final_status", cents(F.col("cost")).alias("order_cost"),
                              cents(F.coalesce(items, line)).alias("items_sum"), cents(F.col("cost") - F.col("payment")).alias("points_spent"))
    spent = wh.bonus_payments.where("order_id is not null").groupBy("order_id", "event_id").agg(F.sum("bonus_payment").alias("sum"))
    spent = spent.groupBy(F.col("order_id").alias("order_key")).agg(cents(F.max_by("sum", "event_id")).alias("bonus_payment_sum"))
    delivered = latest_objects(readable_objects(wh.src.delivery_feed, "delivery_id")).select(
        J.field_text(F.col("v"), "order_id").alias("order_key"), J.to_decimal(J.field_text(F.col("v"), "sum"), T.DecimalType(28, 10)).alias("sum"))
    delivered = delivered.where("order_key is not null").groupBy("order_key").agg(cents(F.sum("sum")).alias("delivery_sum"))
    compared = {"items": F.col("items_sum") != F.col("order_cost"), "points": F.col("bonus_payment_sum") != F.col("points_spent"),
                "delivery": F.col("delivery_sum") != F.col("order_cost")}
    found = orders.join(spent, "order_key", "left").join(delivered, "order_key", "left").withColumn(
        "mismatches", F.array_compact(F.array(*[F.when(differs, name) for name, differs in compared.items()])))
    return found.where(F.size("mismatches") > 0).select(
        "order_key", "final_status", "order_cost", "items_sum", "points_spent", "bonus_payment_sum", "delivery_sum", "mismatches")
