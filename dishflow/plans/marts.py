"""Payout marts: the daily restaurant settlement and the monthly courier ledger.

Measures are summed exactly in decimal and rounded once, half away from
zero, when the row is formed. Both aggregations are partial before the
shuffle, so a restaurant or courier holding a large share of the rows costs
one pre-aggregated row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishflow.functions.money import dec, to_money
from dishflow.operators.ids import number_rows
from dishflow.plans.joins import lookup

# Share of the order total the platform keeps as a processing fee.
PROCESSING_FEE = Decimal("0.25")
# Share of tips passed on to couriers.
TIP_SHARE = Decimal("0.95")


@dataclass(frozen=True)
class Tier:
    """A courier pay tier: applies while the month's mean rating is below ``below``."""

    below: Decimal | None
    share: Decimal
    minimum: Decimal


# Courier pay tiers by monthly mean rating: share of each delivery's sum, and
# the minimum paid per delivery.
#   mean < 4: 5%, 100;  4 <= mean < 4.5: 7%, 150;  4.5 <= mean < 4.9: 8%, 175;  mean >= 4.9: 10%, 200
DEFAULT_TIERS = (
    Tier(Decimal("4"), Decimal("0.05"), Decimal("100")),
    Tier(Decimal("4.5"), Decimal("0.07"), Decimal("150")),
    Tier(Decimal("4.9"), Decimal("0.08"), Decimal("175")),
    Tier(None, Decimal("0.10"), Decimal("200")),
)


def settlement_report(orders: DataFrame, sales: DataFrame, restaurants: DataFrame,
                      fee: Decimal = PROCESSING_FEE) -> DataFrame:
    """Per restaurant and order date: closed orders with sales, their totals,
    the processing fee and what the restaurant is owed (not clamped at zero).

    Sales are summed per order before the join, so the join sees one row per
    order instead of one per item.
    """
    per_order = sales.groupBy("order_key").agg(F.sum("total_sum").alias("t"),
                                                F.sum("bonus_payment").alias("b"),
                                                F.sum("bonus_grant").alias("g"))
    closed = (orders.where(F.col("order_status") == "CLOSED")
                    .select("order_key", "restaurant_key", F.to_date("ts").alias("settlement_date")))
    daily = (closed.join(per_order, "order_key")
                   .groupBy("restaurant_key", "settlement_date")
                   .agg(F.count(F.lit(1)).alias("orders_count"), F.sum("t").alias("t"),
                        F.sum("b").alias("b"), F.sum("g").alias("g")))
    names = restaurants.select(F.col("id").alias("restaurant_id"),
                               F.col("restaurant_id").alias("restaurant_key"), "restaurant_name")
    out = lookup(daily, names, ["restaurant_key"])
    t, b = F.col("t"), F.col("b")
    return out.select("restaurant_id", "restaurant_key", "restaurant_name", "settlement_date",
                      F.col("orders_count").cast("long").alias("orders_count"),
                      to_money(t).alias("orders_total_sum"), to_money(b).alias("orders_bonus_payment_sum"),
                      to_money(F.col("g")).alias("orders_bonus_granted_sum"),
                      to_money(t * dec(fee)).alias("order_processing_fee"),
                      to_money(t * (dec(1) - dec(fee)) - b).alias("restaurant_reward_sum"))


def _tier_index(rate_sum: Column, n: Column, tiers) -> Column:
    """Index of the tier for mean = rate_sum / n, compared exactly (no division)."""
    expr = F.lit(len(tiers) - 1)
    for i in reversed(range(len(tiers) - 1)):
        expr = F.when(rate_sum < n * dec(tiers[i].below), F.lit(i)).otherwise(expr)
    return expr


def rounded_mean_tenths(rate_sum: str, n: str) -> Column:
    """Mean rating rounded half away from zero to one place, in exact integer
    arithmetic: tenths = sign(s) * ((20|s| + n) div 2n)."""
    tenths = F.expr(f"sign({rate_sum}) * ((abs({rate_sum}) * 20 + {n}) div ({n} * 2))").cast("long")
    return (tenths.cast("decimal(20,0)") / dec(10)).cast("decimal(14,1)")


def courier_month_sums(deliveries: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Per courier and month of the order time: count, rating sum, order and tip
    sums, and the courier pay under every tier, all in one aggregation pass."""
    s = F.col("sum")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("rate").cast("long")).alias("rate_sum"),
            F.sum(s).alias("order_sum"), F.sum("tip_sum").alias("tip_sum")]
    for i, tier in enumerate(tiers):
        aggs.append(F.sum(F.greatest(s * dec(tier.share), dec(tier.minimum))).alias(f"pay_{i}"))
    return (deliveries.groupBy("courier_key", F.year("ts").alias("settlement_year"),
                               F.month("ts").alias("settlement_month"))
                      .agg(*aggs))


def courier_ledger_rows(sums: DataFrame, tiers=DEFAULT_TIERS, fee: Decimal = PROCESSING_FEE,
                        tip_share: Decimal = TIP_SHARE) -> DataFrame:
    """Ledger measures from ``courier_month_sums``: the tier chosen by the unrounded
    mean picks one of the per-tier pay sums."""
    n, rs = F.col("n"), F.col("rate_sum")
    idx = _tier_index(rs, n, tiers)
    pay = F.col(f"pay_{len(tiers) - 1}")
    for i in reversed(range(len(tiers) - 1)):
        pay = F.when(idx == i, F.col(f"pay_{i}")).otherwise(pay)
    return sums.select(
        "courier_key", "settlement_year", "settlement_month",
        n.cast("long").alias("orders_count"), to_money(F.col("order_sum")).alias("orders_total_sum"),
        rounded_mean_tenths("rate_sum", "n").alias("rate_avg"),
        to_money(F.col("order_sum") * dec(fee)).alias("order_processing_fee"),
        to_money(pay).alias("courier_order_sum"), to_money(F.col("tip_sum")).alias("courier_tips_sum"),
        to_money(pay + F.col("tip_sum") * dec(tip_share)).alias("courier_reward_sum"),
        idx.alias("tier"))


def courier_ledger(deliveries: DataFrame, couriers: DataFrame, tiers=DEFAULT_TIERS,
                   with_tier: bool = False) -> DataFrame:
    """Monthly courier pay: tier share of each delivery with a per-delivery minimum,
    plus 95% of tips. ``deliveries`` has courier_key, ts, rate, sum, tip_sum.
    ``with_tier`` adds the index of the tier applied (0 = lowest)."""
    rows = courier_ledger_rows(courier_month_sums(deliveries, tiers), tiers)
    if not with_tier:
        rows = rows.drop("tier")
    names = couriers.select(F.col("courier_id").alias("courier_key"), "courier_name")
    out = lookup(rows, names, ["courier_key"])
    out = number_rows(out, ["courier_key", "settlement_year", "settlement_month"], 1)
    return out.select("id", "courier_key", "courier_name", "settlement_year", "settlement_month",
                      "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
                      "courier_order_sum", "courier_tips_sum", "courier_reward_sum",
                      *(["tier"] if with_tier else []))
