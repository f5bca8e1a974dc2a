"""JSON texts are parsed and read once per row. All rows are made up for these tests."""

import tempfile
from datetime import datetime

from dishflow import schemas
from dishflow.plans import warehouse as W

START = datetime(2025, 1, 1)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_do_not_repeat_reads_of_json(spark):
    valid = W.latest_deliveries(spark.createDataFrame([], schemas.API_FEED)).where("is_valid and rate > 3")
    paid = W.usable_payments(W.bonus_payments(spark.createDataFrame([(1, START, "x", "{}")], schemas.BONUS_OUTBOX).repartition(2)))
    for plan in (_plan(valid), _plan(paid)):
        reads = [line for line in plan.splitlines() if "Filter" in line and "variant_get" in line]
        assert not [line for line in reads if "rate" in line or "bonus" in line or "_id" in line]


def test_fields_are_read_from_json_in_one_step(spark):
    delivery = W.delivery_objects(spark.createDataFrame([(START, 0, "{}")], schemas.API_FEED).repartition(2))
    paid = W.bonus_payments(spark.createDataFrame([(1, START, "bonus_transaction", "{}")], schemas.BONUS_OUTBOX).repartition(2))
    assert [_plan(df).count("variant_get") for df in (delivery, paid)] == [1, 1]
