"""Rows that must not be lost after a stop, and rows that must go when their newest
version no longer qualifies. All rows are made up for these tests."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dishflow import schemas
from dishflow.functions import json as J
from dishflow.operators.store import PartitionedTableStore, TableStore
from dishflow.queries import reports
from dishflow.queries.warehouse import _wh


class Sources:
    def __init__(self, **tables):
        self.__dict__.update(tables)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="dishflow-test-"))


def test_month_tables_survive_a_stop_before_the_marker(spark):
    store = _store(spark)
    parts = PartitionedTableStore(store)
    months = ["2025-01", "2025-02", "2025-03"]
    rows = spark.createDataFrame([(k, m) for k, m in enumerate(months)], "id int, __month string")
    parts.write("t", rows, "__month", months)
    # As a stop between the move and the marker leaves it.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.root}/t/__month=2025-02/v00000002")
    parts.write("t", rows, "__month", months)
    assert sorted(r.id for r in parts.read("t").collect()) == [0, 1, 2]


def _order(key, day, user="u1", restaurant="r1"):
    at = datetime(2025, day // 28 + 1, day % 28 + 1)
    return (key, at, at, "CLOSED", (restaurant,), (user,), [("p", "Soup", None, 1)], None, None, [])


def test_text_after_a_json_object_is_malformed(spark):
    texts = ['{"a": 1}', ' {"a": {"b": [1]}} ', '{"a": 1} trailing', '{"a": 1}}', '{"a": 1}] x', '{"a": 1', '', None, '{"a": 1}{"a": 2}', '{"a": 1}]}',
             '{"a":1},"b":2', '{"a":1},"v":2', '{"a":1},"end of text":1', '{"a":1},"end of text":1,"b":{"c":1']
    got = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").withColumn("v", J.parse("t")).select(
        "k", J.is_object(F.col("v")).alias("ok")).collect()
    assert [r.k for r in sorted(got) if r.ok] == [0, 1]


def test_distinct_customer_estimates_are_within_five_per_cent(spark, sf001):
    exact = _wh(spark, sf001).dm_orders.where("order_status = 'CLOSED'").groupBy(
        "restaurant_key", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(F.count_distinct("user_key").alias("users"))
    both = reports.approx_distinct_users_restaurant_month(spark, sf001).join(exact, ["restaurant_key", "year", "month"])
    assert both.count() > 100 and both.where("abs(users_est - users) > 0.05 * users").count() == 0
