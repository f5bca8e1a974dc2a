"""Merges that leave the files of untouched buckets alone. All rows are made up for these tests."""

import tempfile

from dishflow.operators.buckets import merge_into_buckets
from dishflow.operators.store import PartitionedTableStore, TableStore


def _table(spark, rows):
    return spark.createDataFrame(rows, "k long, v string")


def _files(store, table):
    return set(store.read(table).inputFiles())


def test_a_small_batch_rewrites_its_own_buckets_only(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="dishflow-buckets-"))
    merge_into_buckets(store, "t", _table(spark, [(k, "old") for k in range(200)]), ["k"], buckets=8)
    before = _files(store, "t")
    # Another number of buckets changes nothing in a table that exists; int keys meet bigint ones.
    merge_into_buckets(store, "t", _table(spark, [(7, "new")]).selectExpr("int(k) k", "v"), ["k"], buckets=5)
    after = _files(store, "t")
    assert len(PartitionedTableStore(store).values("t")) == 8
    assert len({f.split("/v0000")[0] for f in before - after}) == 1 and len(after & before) >= 7
    assert {r.k: r.v for r in store.read("t").collect()} == {k: "new" if k == 7 else "old" for k in range(200)}


def test_keys_leave_and_empty_batches_write_nothing(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="dishflow-buckets-"))
    merge_into_buckets(store, "t", _table(spark, []), ["k"])
    assert store.read("t").count() == 0
    merge_into_buckets(store, "t", _table(spark, [(1, "a"), (2, "b"), (None, "c")]), ["k"])
    files = _files(store, "t")
    merge_into_buckets(store, "t", _table(spark, []), ["k"])
    assert _files(store, "t") == files
    merge_into_buckets(store, "t", _table(spark, [(3, "d")]), ["k"], gone=_table(spark, [(1, None), (99, None)]))
    assert sorted((r.k or 0, r.v) for r in store.read("t").collect()) == [(0, "c"), (2, "b"), (3, "d")]


def test_the_row_that_sorts_first_stays(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="dishflow-buckets-"))
    for v in "bac":
        merge_into_buckets(store, "t", _table(spark, [(1, v)]), ["k"], order=["v"], keep_newer_target=True)
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]


def test_a_table_written_whole_stays_whole(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="dishflow-buckets-"))
    store.write("t", _table(spark, [(1, "a"), (2, "b")]))
    merge_into_buckets(store, "t", _table(spark, [(2, "c")]), ["k"])
    assert store.versions("t") == [1, 2] and sorted(map(tuple, store.read("t").collect())) == [(1, "a"), (2, "c")]


def test_rows_of_a_new_table_are_computed_once(spark):
    store, seen = TableStore(spark, tempfile.mkdtemp(prefix="dishflow-buckets-")), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    merge_into_buckets(store, "t", _table(spark, [(k, "a") for k in range(50)]).mapInArrow(counted, "k long, v string"), ["k"])
    assert store.read("t").count() == 50 and seen.value == 50
