"""Accounts of single orders add up to the payout marts."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from dishflow.queries import reports
from dishflow.queries.warehouse import _wh


def test_rewards_add_up_to_the_marts_and_every_item_counts_once(spark, sf0001):
    wh = _wh(spark, sf0001)
    orders = reports.order_margin(spark, sf0001)
    n, total, restaurants, couriers = orders.agg(F.count(F.lit(1)), F.sum("orders_total_sum"), F.sum("restaurant_reward_sum"),
                                                F.sum("courier_reward_sum")).first()
    settled, owed = wh.settlement_report.agg(F.sum("orders_total_sum"), F.sum("restaurant_reward_sum")).first()
    paid = wh.courier_ledger.agg(F.sum("courier_reward_sum")).first()[0]
    assert n and total == settled
    assert abs(restaurants - owed) <= n * D("0.01") and abs(couriers - paid) <= n * D("0.01")

    gaps = reports.settlement_gaps(spark, sf0001).groupBy("outcome").agg(F.sum("items").alias("items"), F.sum("amount").alias("amount")).collect()
    assert sum(r["items"] for r in gaps) == wh.order_items.where("final_status = 'CLOSED'").count()
    assert abs({r["outcome"]: r["amount"] for r in gaps}["settled"] - settled) <= n * D("0.01")
