"""Wrapped document exports, backfills of the paged service and courier pay corrections.
Documents, responses and failures below are made up for these tests."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from dishflow import schemas
from dishflow.operators.latest import known_by
from dishflow.operators.store import TableStore
from dishflow.plans.adjustments import LINES_TABLE, adjustment_lines, paid_ledger, post_adjustments
from dishflow.plans.model import TimeCut, Warehouse
from dishflow.sources import SourceTables
from dishflow.sources.documents import read_wrapped_documents


def _folder():
    return tempfile.mkdtemp(prefix="dishflow-test-")


def _lines(*documents):
    path = f"{_folder()}/export.jsonl"
    with open(path, "w", encoding="utf-8") as out:
        out.writelines((d if isinstance(d, str) else json.dumps(d, ensure_ascii=False)) + "\n" for d in documents)
    return path


def test_ids_and_times_are_unwrapped_at_every_depth(spark):
    text = 'plain {"$oid": "x"}'
    path = _lines(
        {"_id": {"$oid": "o1"}, "date": {"$date": "2025-01-05T12:30:00Z"}, "update_ts": {"$date": "2025-01-05T15:30:00.482000+03:00"},
         "final_status": text, "restaurant": {"id": {"$oid": "r1"}}, "user": None,
         "order_items": [{"id": {"$oid": "p1"}, "name": '{"$date": "y"}', "price": 12.50, "quantity": 2}, {"id": None, "name": None}],
         "statuses": [{"status": "OPEN", "dttm": {"$date": "2025-01-05T12:30:01.5Z"}}, {"status": "CLOSED", "dttm": None}]},
        {"_id": {"$oid": "o2"}, "date": None})
    first, second = read_wrapped_documents(spark, path, schemas.ORDER_DOCS).orderBy("_id").collect()
    assert (first._id, first.date, first.update_ts) == ("o1", dt.datetime(2025, 1, 5, 12, 30), dt.datetime(2025, 1, 5, 12, 30, 0, 482000))
    assert first.final_status == text and first.restaurant.id == "r1" and first.user is None
    assert [(i.id, i.name, i.price and float(i.price), i.quantity) for i in first.order_items] == [("p1", '{"$date": "y"}', 12.5, 2), (None, None, None, None)]
    assert [s.dttm for s in first.statuses] == [dt.datetime(2025, 1, 5, 12, 30, 1, 500000), None]
    assert second._id == "o2" and second.date is None and second.order_items is None


@pytest.mark.parametrize("line", ['{"_id": {"$oid": "u1"', '{"name": "no id"}'])
def test_an_unreadable_export_line_fails_the_read(spark, line):
    with pytest.raises(Exception, match="unreadable export line"):
        read_wrapped_documents(spark, _lines({"_id": {"$oid": "u0"}}, line), schemas.USER_DOCS).collect()


DELIVERIES = {"2024-12-30": 120, "2025-01-13": 50, "2025-01-20": 1}


def _serve(options, offset, limit):
    week = options["from"][:10] if "from" in options else "couriers"
    if week == options.get("broken"):
        raise RuntimeError("request failed with status 500")
    held = [{"_id": f"{week}-{k:04d}", "name": f"n{k}"} for k in range(DELIVERIES.get(week, 70 if week == "couriers" else 0))]
    return held[offset: offset + limit]


def test_rows_known_by_several_deadlines(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), ("b", 9, "z")], "k string, at int, v string")
    wanted = spark.createDataFrame([("a", 1), ("a", 2), ("a", 6), ("b", 9), ("c", 9)], "k string, known_by int")
    assert sorted((r.k, r.known_by, r.v) for r in known_by(rows, wanted, ["k"], "at", [F.desc("at")]).collect()) == [("a", 2, "x"), ("a", 6, "y")]


def test_paid_ledger_equals_a_warehouse_per_month(spark, sf0001):
    src, measures = SourceTables(spark, sf0001), ["orders_count", "orders_total_sum", "rate_avg", "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]
    got = sorted(map(tuple, paid_ledger(src).select("courier_key", "settlement_year", "settlement_month", *measures).collect()))
    want = []
    for month in range(1, 7):
        then = Warehouse(TimeCut(src, f"2025-{month + 1:02d}-10 00:00:00")).courier_ledger.where(F.col("settlement_month") == month)
        want += map(tuple, then.select("courier_key", "settlement_year", "settlement_month", *measures).collect())
    assert got == sorted(want) and len(got) > 20


def test_corrections_are_posted_once(spark):
    ddl = "courier_key string, settlement_year int, settlement_month int, orders_count long, courier_order_sum decimal(14,2), courier_tips_sum decimal(14,2), courier_reward_sum decimal(14,2)"

    def ledger(**pay):
        return spark.createDataFrame([(k, 2025, 1, n, None, None, None) for k, (n, _) in pay.items()], ddl).drop("courier_reward_sum").join(
            spark.createDataFrame([(k, s) for k, (_, s) in pay.items()], "courier_key string, s double"), "courier_key").selectExpr(
            "courier_key", "settlement_year", "settlement_month", "orders_count", "cast(s as decimal(14,2)) courier_order_sum",
            "cast(0 as decimal(14,2)) courier_tips_sum", "cast(s as decimal(14,2)) courier_reward_sum")

    store = TableStore(spark, _folder())
    paid, due = ledger(same=(2, 10.0), less=(3, 30.0), gone=(1, 5.0)), ledger(same=(2, 10.0), less=(2, 20.5), new=(1, 7.0))
    assert post_adjustments(store, paid, due) == 3
    lines = {r.courier_key: r for r in store.read(LINES_TABLE).collect()}
    assert {k: (float(r.paid_sum), float(r.due_sum), float(r.adjustment_sum), r.orders_count_diff) for k, r in lines.items()} == {
        "less": (30.0, 20.5, -9.5, -1), "gone": (5.0, 0.0, -5.0, -1), "new": (0.0, 7.0, 7.0, 1)}
    assert post_adjustments(store, paid, due) == 0 and store.read(LINES_TABLE).count() == 3
    assert post_adjustments(store, paid, ledger(same=(2, 10.0), less=(2, 21.0), new=(1, 7.0))) == 1
    last = adjustment_lines(paid, due, store.read(LINES_TABLE)).collect()
    assert [(r.courier_key, float(r.paid_sum), float(r.adjustment_sum)) for r in last] == [("less", 21.0, -0.5)]
