"""Hand-sized courier-months and orders with known payouts."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from dishflow import schemas
from dishflow.plans import marts

LEDGER_CASES = [
    # (rate, sum, tip) per delivery -> rate_avg, fee, pay, tips, reward
    ([(3, "1000", "10"), (4, "3000", "0")], "3.5", "1000.00", "250.00", "10.00", "259.50"),
    ([(4, "1000", "10"), (4, "3000", "0")], "4.0", "1000.00", "360.00", "10.00", "369.50"),
    ([(4, "1000", "10"), (5, "3000", "0")], "4.5", "1000.00", "415.00", "10.00", "424.50"),
    ([(5, "1000", "1")] * 9 + [(4, "3000", "1")], "4.9", "3000.00", "2100.00", "10.00", "2109.50"),
    ([(5, "1000", "1")] * 6 + [(4, "3000", "1")], "4.9", "2250.00", "1290.00", "7.00", "1296.65"),
    ([(5, "2000.05", "0.10")], "5.0", "500.01", "200.01", "0.10", "200.10"),
    ([(5, "500", "0")], "5.0", "125.00", "200.00", "0.00", "200.00"),
]


def _deliveries(spark, month_rows):
    rows = []
    for m, deliveries in enumerate(month_rows, start=1):
        for i, (rate, s, tip) in enumerate(deliveries):
            rows.append((f"c-{m}", datetime(2025, m, 1, 12, 0, i), rate, D(s), D(tip)))
    return spark.createDataFrame(rows, "courier_key string, ts timestamp_ntz, rate int, sum decimal(14,2), "
                                       "tip_sum decimal(14,2)")


def test_ledger_tiers_minimums_and_rounding(spark):
    deliveries = _deliveries(spark, [c[0] for c in LEDGER_CASES])
    # Courier names are made up for the test.
    couriers = spark.createDataFrame([(f"c-{m}", f"Courier {m}") for m in range(1, 8)], "courier_id string, courier_name string")
    out = {r.settlement_month: r for r in marts.courier_ledger(deliveries, couriers).collect()}
    for m, (_, rate, fee, pay, tips, reward) in enumerate(LEDGER_CASES, start=1):
        r = out[m]
        assert (r.rate_avg, r.order_processing_fee, r.courier_order_sum, r.courier_tips_sum, r.courier_reward_sum) == \
            (D(rate), D(fee), D(pay), D(tips), D(reward)), m


def test_ledger_schema(spark):
    deliveries = _deliveries(spark, [LEDGER_CASES[0][0]])
    couriers = spark.createDataFrame([("c-1", "A")], "courier_id string, courier_name string")
    out = marts.courier_ledger(deliveries, couriers)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schemas.COURIER_LEDGER]


def test_settlement_example(spark):
    orders = spark.createDataFrame([(1, "o-1", "CLOSED", "r-1", "u-1", datetime(2023, 1, 5, 12, 30))],
                                   schemas.DM_ORDERS)
    sales = spark.createDataFrame([
        ("o-1", "p-1", 2, D("300.00"), D("600.00"), D("100.00"), D("25.00")),
        ("o-1", "p-2", 1, D("50.50"), D("50.50"), D("0.00"), D("2.50"))], schemas.FCT_PRODUCT_SALES)
    restaurants = spark.createDataFrame([(7, "r-1", "Corner", datetime(2022, 1, 1), datetime(2099, 12, 31))],
                                        schemas.DM_RESTAURANTS)
    r = marts.settlement_report(orders, sales, restaurants).collect()[0]
    assert (r.restaurant_id, r.orders_count, r.orders_total_sum, r.orders_bonus_payment_sum,
            r.orders_bonus_granted_sum, r.order_processing_fee, r.restaurant_reward_sum) == \
        (7, 1, D("650.50"), D("100.00"), D("27.50"), D("162.63"), D("387.88"))


@pytest.mark.parametrize("s,n,expected", [(45, 10, "4.5"), (44, 10, "4.4"), (49, 10, "4.9"), (7, 2, "3.5"),
                                          (10, 3, "3.3"), (11, 3, "3.7"), (-7, 2, "-3.5")])
def test_mean_rounds_half_away_from_zero(spark, s, n, expected):
    df = spark.createDataFrame([(s, n)], "rate_sum bigint, n bigint")
    assert df.select(marts.rounded_mean_tenths("rate_sum", "n")).first()[0] == D(expected)
