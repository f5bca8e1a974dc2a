"""The menu in force at placement, found by the day-bucketed as-of join."""

from datetime import datetime
from decimal import Decimal as D

from dishflow import schemas
from dishflow.plans.reports import menu_price_drift


def test_menu_version_in_force_decides_drift(spark):
    # Restaurant, dishes and orders below are made up for the test.
    v1 = ("r1", "Corner", [("p1", "Soup", D("100"), "soups")], datetime(2025, 1, 1))
    v2 = ("r1", "Corner", [("p1", "Soup", D("120"), "soups")], datetime(2025, 1, 10, 12))
    rests = [v1, v2]

    def order(oid, placed, name, price, pid="p1"):
        return (oid, placed, placed, "CLOSED", ("r1",), ("u1",), [(pid, name, D(price), 1)], D(price), D(price), None)

    orders = [order("o1", datetime(2025, 1, 5), "Soup", "100"),
              order("o2", datetime(2025, 1, 12), "Soup", "100"),
              order("o3", datetime(2025, 1, 12), "soup ", "120"),
              order("o4", datetime(2025, 1, 12), "Stew", "120", pid="p9"),
              order("o5", datetime(2025, 1, 10, 8), "Soup", "100"),
              order("o6", datetime(2024, 12, 31), "Soup", "100")]
    out = menu_price_drift(spark.createDataFrame(orders, schemas.ORDER_DOCS),
                           spark.createDataFrame(rests, schemas.RESTAURANT_DOCS))
    got = {r.order_key: (r.not_on_menu, r.name_case_or_space, r.name_differs, r.price_differs) for r in out.collect()}
    assert got == {"o2": (False, False, False, True), "o3": (False, True, False, False),
                   "o4": (True, False, False, False)}


def test_no_list_of_menus_is_broadcast(spark):
    out = menu_price_drift(spark.createDataFrame([], schemas.ORDER_DOCS), spark.createDataFrame([], schemas.RESTAURANT_DOCS))
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Generate explode(sequence" not in plan
    menus = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and ("day#" in line or "product_id#" in line)]
    assert not menus
