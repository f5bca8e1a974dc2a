"""Planted contract violations, plan shape at scale, and the paged API source."""

from datetime import datetime

import pytest

from dishflow import schemas
from dishflow.plans import checks
from dishflow.plans.model import TimeCut, Warehouse
from dishflow.sources import SourceTables
from dishflow.sources.paged_api import read_paged_api

T0 = datetime(2025, 3, 10, 0, 7)


def _feed(spark, bodies):
    return spark.createDataFrame([(T0, i, b) for i, b in enumerate(bodies)], schemas.API_FEED)


def test_planted_delivery_violations(spark):
    # Delivery bodies below are made up for the test; one is deliberately truncated.
    good = ('{"delivery_id": "d1", "order_id": "o1", "courier_id": "c1", "order_ts": "2025-03-03 10:00:00.5",'
            ' "address": "1 Main St", "rate": 5, "sum": "650.50", "tip_sum": 40}')
    bad_rate = good.replace('"d1"', '"d2"').replace('"rate": 5', '"rate": "x"')
    truncated = good[:40]
    no_sum = good.replace('"d1"', '"d3"').replace(', "sum": "650.50"', "")
    out = checks.check_delivery_contract(_feed(spark, [good, bad_rate, truncated, no_sum]))
    got = sorted((r.delivery_id or "", r.rule) for r in out.collect())
    assert got == [("", "malformed_json"), ("d2", "bad_type:rate"), ("d3", "missing:sum")]
    q = {r.page_offset: (r.status, r.reason) for r in checks.quarantine_delivery_feed(
        _feed(spark, [good, bad_rate, truncated, no_sum])).collect()}
    assert q == {0: ("valid", None), 1: ("quarantined", "bad_type:rate"), 2: ("quarantined", "malformed_json"),
                 3: ("quarantined", "missing:sum")}


def test_planted_courier_violations(spark):
    # Courier bodies below are made up for the test.
    bodies = ['{"_id": "c1", "name": "Ann"}', '{"_id": "c2"}', '{"_id": "", "name": "X"}', '{"_id": "c4", "name": ""}',
              "not json"]
    got = sorted((r.page_offset, r.rule) for r in checks.check_courier_contract(_feed(spark, bodies)).collect())
    assert got == [(1, "missing:name"), (2, "missing:_id"), (4, "malformed_json")]


def test_ledger_range_report_counts_months_without_tips(spark):
    ledger = spark.createDataFrame([(1, "c1", "A", 2025, 1, 3, 10.0, 4.5, 2.5, 200.0, 0.0, 200.0),
                                    (2, "c2", "B", 2021, 13, 1, 10.0, 0.5, 2.5, 200.0, 5.0, 204.75)],
                                   "id bigint, courier_key string, courier_name string, settlement_year int, "
                                   "settlement_month int, orders_count bigint, orders_total_sum double, rate_avg double, "
                                   "order_processing_fee double, courier_order_sum double, courier_tips_sum double, "
                                   "courier_reward_sum double")
    got = {r.rule: r.violations for r in checks.check_ledger_ranges(ledger).collect()}
    assert got["courier_tips_sum"] == 1 and got["settlement_year"] == 1 and got["settlement_month"] == 1
    assert got["rate_avg"] == 1 and got["orders_count"] == 0 and len(got) == 9


def test_mart_plans_have_no_python_or_cartesian_steps(spark, sf001):
    wh = Warehouse(SourceTables(spark, sf001))
    for df in (wh.courier_ledger, wh.settlement_report, wh.fct_product_sales):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_time_cut_and_projection_reach_the_scan(spark, sf001):
    cut = TimeCut(SourceTables(spark, sf001), "2025-04-01 00:00:00")
    df = cut.order_docs.select("_id", "date")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(update_ts), LessThan(update_ts" in plan
    assert "ReadSchema: struct<_id:string,date:timestamp_ntz,update_ts:timestamp_ntz>" in plan


# Objects below stand in for an API response and are made up for the test.
OBJECTS = [{"_id": f"c{i:03d}", "name": f"N{i}"} for i in range(51)]


def _fetch_n(n):
    def fetch(options, offset, limit):
        return OBJECTS[:n][offset:offset + limit]
    return fetch


@pytest.mark.parametrize("n", [0, 50, 51])
def test_paged_api_reads_every_page_once(spark, n):
    df = read_paged_api(spark, "http://example.invalid/couriers", fetch=_fetch_n(n), streams=3,
                        fetched_at="2025-01-06 00:00:00")
    rows = df.collect()
    assert len(rows) == n and len({r.body for r in rows}) == n


def _failing(options, offset, limit):
    raise RuntimeError("request failed with status 500")


def test_paged_api_fails_on_request_error(spark):
    df = read_paged_api(spark, "http://example.invalid/couriers", fetch=_failing, streams=2)
    with pytest.raises(Exception):
        df.collect()


def test_reader_stops_at_the_first_empty_page(spark):
    from dishflow.plans.feeds import read_pages
    # Page offsets below are made up for the test: one gap at 100, one misaligned page.
    t1, t2 = datetime(2025, 1, 6), datetime(2025, 1, 13)
    rows = [(t1, o, "{}") for o in (0, 50, 150, 200)] + [(t2, o, "{}") for o in (0, 25, 50)] + [(datetime(2025, 1, 20), 50, "{}")]
    got = sorted((r.fetched_at, r.page_offset) for r in read_pages(spark.createDataFrame(rows, schemas.API_FEED)).collect())
    assert got == [(t1, 0), (t1, 50), (t2, 0), (t2, 50)]
