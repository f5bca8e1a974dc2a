"""The first load of a table moves its rows no more often than it has to. All rows are made up for these tests."""

import tempfile
import uuid
from datetime import datetime

from dishflow import schemas
from dishflow.operators.buckets import merge_into_buckets
from dishflow.operators.store import TableStore
from dishflow.plans.documents import changed_versions, incoming_versions
from dishflow.plans.staging import stage_documents


def _stages(spark, action) -> int:
    """The most stages that a job of ``action`` has."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    return max(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group))


def test_latest_documents_are_numbered_where_they_are(spark):
    rows = [(f"o{n % 70}", None, datetime(2025, 1, 1 + n // 70)) + (None,) * 7 for n in range(200)]
    docs = spark.createDataFrame(rows + rows[:50] + [(None, None, datetime(2025, 1, 1)) + (None,) * 7], schemas.ORDER_DOCS)
    staged = changed_versions(None, incoming_versions(docs, schemas.ORDER_DOCS, first=True), True)
    assert staged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    # The same rows and ids as by the plain way.
    assert sorted(staged.collect(), key=str) == sorted(stage_documents(docs, schemas.ORDER_DOCS, with_load_seq=True).collect(), key=str)


def test_a_table_in_buckets_is_copied_without_a_shuffle(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="dishflow-first-"))
    merge_into_buckets(store, "t", spark.range(1000).selectExpr("id k", "id * 2 v"), ["k"], buckets=4)
    copy = lambda: merge_into_buckets(store, "copy", store.read("t").selectExpr("k", "v + 1 v"), ["k"], buckets=4, placed=True)
    assert _stages(spark, copy) == 1
    assert len(store.read("copy").inputFiles()) <= 4 * 4
    assert sorted(map(tuple, store.read("copy").collect())) == [(k, 2 * k + 1) for k in range(1000)]
    copy()
    assert store.read("copy").count() == 1000
