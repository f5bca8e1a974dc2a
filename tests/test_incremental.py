"""Cursors: ties at a batch boundary, empty batches, id ranges."""

from datetime import datetime

from dishflow.operators.incremental import id_batch, time_batch


def test_time_cursor_splits_ties_without_loss(spark):
    t = datetime(2025, 3, 1, 10, 0, 0, 123456)
    docs = spark.createDataFrame([("a", t), ("b", t), ("c", t), ("c", t)], "_id string, update_ts timestamp_ntz")
    first, top1 = time_batch(docs, limit=2)
    assert sorted(r._id for r in first.collect()) == ["a", "b"] and top1 == (t, "b")
    second, top2 = time_batch(docs, top1[0], top1[1], limit=2)
    assert sorted({r._id for r in second.collect()}) == ["c"] and top2 == (t, "c")
    third, top3 = time_batch(docs, top2[0], top2[1], limit=2)
    assert third.count() == 0 and top3 is None


def test_id_cursor_batches_are_consecutive_ranges(spark):
    df = spark.range(0, 25).withColumnRenamed("id", "id")
    seen, cursor = [], -1
    while True:
        batch, top = id_batch(df, cursor, 10)
        if top is None:
            break
        ids = sorted(r.id for r in batch.collect())
        assert ids == list(range(cursor + 1, top + 1))
        seen += ids
        cursor = top
    assert seen == list(range(25))
