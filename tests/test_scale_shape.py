"""Join strategy behind the size check, and a hot courier checked by brute force."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal as D

from dishflow.plans import marts
from dishflow.plans.joins import lookup


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_size_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(lookup(facts, dim, ["k"]))
        shuffled = lookup(facts, dim, ["k"], max_bytes=0)
        assert "BroadcastHashJoin" not in _plan(shuffled) and shuffled.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _money(x: D) -> D:
    return x.quantize(D("0.01"), rounding=ROUND_HALF_UP)


def test_ledger_with_a_hot_courier_matches_brute_force(spark):
    # Deliveries below are made up for the test; courier c0 holds a third of them.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        courier = "c0" if i % 3 == 0 else f"c{1 + rnd.randrange(40)}"
        rows.append((courier, datetime(2025, 1 + rnd.randrange(3), 1 + rnd.randrange(28), 12), rnd.choice([1, 3, 4, 5, 5]),
                     D(rnd.randrange(1000, 500000)) / 100, D(rnd.randrange(0, 5)) * 25))
    df = spark.createDataFrame(rows, "courier_key string, ts timestamp_ntz, rate int, sum decimal(14,2), "
                                     "tip_sum decimal(14,2)").repartition(7)
    couriers = spark.createDataFrame([(f"c{i}", f"Courier {i}") for i in range(41)], "courier_id string, courier_name string")
    got = {(r.courier_key, r.settlement_month): r for r in marts.courier_ledger(df, couriers).collect()}

    groups = {}
    for c, ts, rate, s, tip in rows:
        groups.setdefault((c, ts.month), []).append((rate, s, tip))
    assert set(got) == set(groups)
    for key, ds in groups.items():
        n, rs = len(ds), sum(d[0] for d in ds)
        mean = D(rs) / D(n)
        share, minimum = ((D("0.05"), 100) if mean < 4 else (D("0.07"), 150) if mean < D("4.5")
                          else (D("0.08"), 175) if mean < D("4.9") else (D("0.10"), 200))
        pay = sum(max(s * share, D(minimum)) for _, s, _ in ds)
        tips = sum(t for _, _, t in ds)
        r = got[key]
        assert r.orders_count == n
        assert r.rate_avg == mean.quantize(D("0.1"), rounding=ROUND_HALF_UP)
        assert r.courier_order_sum == _money(pay) and r.courier_tips_sum == _money(tips)
        assert r.courier_reward_sum == _money(pay + tips * D("0.95"))
