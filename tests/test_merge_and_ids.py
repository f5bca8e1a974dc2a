"""Keyed merges and surrogate ids: replay changes nothing, ids never move."""

from datetime import datetime

from pyspark.sql import functions as F

from dishflow.operators.ids import number_by_batch, number_rows
from dishflow.operators.merge import upsert, upsert_partial, upsert_with_ids


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k string, v string, t int")


def test_upsert_inserts_overwrites_and_replays(spark):
    target = _kv(spark, [("a", "1", 1), ("b", "1", 1)])
    batch = _kv(spark, [("b", "2", 2), ("c", "2", 2), ("c", "3", 3)])
    order = [F.desc("t")]
    once = upsert(target, batch, ["k"], order)
    twice = upsert(once, batch, ["k"], order)
    expect = {("a", "1", 1), ("b", "2", 2), ("c", "3", 3)}
    assert {tuple(r) for r in once.collect()} == expect
    assert {tuple(r) for r in twice.collect()} == expect


def test_upsert_keeps_newer_target_row(spark):
    target = _kv(spark, [("a", "new", 5)])
    late = _kv(spark, [("a", "old", 1)])
    out = upsert(target, late, ["k"], [F.desc("t")], keep_newer_target=True)
    assert [tuple(r) for r in out.collect()] == [("a", "new", 5)]


def test_partial_upsert_null_overwrites_and_first_value_kept(spark):
    target = spark.createDataFrame([("a", "first", "x")], "k string, name string, m string")
    batch = spark.createDataFrame([("a", "second", None), ("b", "other", "y")], "k string, name string, m string")
    out = {r.k: r for r in upsert_partial(target, batch, ["k"], ["m"]).collect()}
    assert (out["a"].name, out["a"].m) == ("first", None)
    assert (out["b"].name, out["b"].m) == ("other", "y")


def test_stable_ids_exceed_previous_maximum(spark):
    first = spark.createDataFrame([("a",), ("b",)], "k string")
    t1 = upsert_with_ids(None, first, ["k"])
    ids1 = {r.k: r.id for r in t1.collect()}
    t2 = upsert_with_ids(t1, spark.createDataFrame([("b",), ("c",)], "k string"), ["k"])
    ids2 = {r.k: r.id for r in t2.collect()}
    assert ids2["a"] == ids1["a"] and ids2["b"] == ids1["b"]
    assert ids2["c"] > max(ids1.values())
    t3 = upsert_with_ids(t2, spark.createDataFrame([("c",)], "k string"), ["k"])
    assert {r.k: r.id for r in t3.collect()} == ids2


def test_ids_do_not_depend_on_partitioning(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), F.col("id")).alias("k"))
    a = {r.k: r.id for r in number_rows(keys.repartition(3), ["k"], 1).collect()}
    b = {r.k: r.id for r in number_rows(keys.repartition(17), ["k"], 1).collect()}
    assert a == b and len(set(a.values())) == 5000


def test_batch_numbering_equals_sequential_merges(spark):
    rows = [(f"k{i}", datetime(2025, 1, 1 + i % 4)) for i in range(300)]
    keys = spark.createDataFrame(rows, "k string, day timestamp_ntz").withColumn("day", F.to_date("day"))
    one_pass = {r.k: r.id for r in number_by_batch(keys, "k", "day", buckets=16).collect()}
    target = None
    for day in sorted({r[1].date() for r in rows}):
        batch = keys.where(F.col("day") == F.lit(day)).select("k")
        target = upsert_with_ids(target, batch, ["k"], buckets=16)
        target = spark.createDataFrame(target.collect(), target.schema)
    assert one_pass == {r.k: r.id for r in target.collect()}
