"""Changes between two states of a table, against a comparison in plain Python."""

import random

from dishflow.operators.changes import keyed_changes
from dishflow.operators.store import TableStore
from dishflow.plans.changes import TABLE_KEYS, write_changes
from dishflow.plans.model import TimeCut, Warehouse
from dishflow.queries.warehouse import _src
from dishflow.session import new_run_dir

SCHEMA = "id long, k string, part int, b string, a double"


def test_keyed_changes_equal_a_comparison_of_dicts(spark):
    draw = random.Random(5)

    def state():  # rows made up for this test, with nulls in keys and values
        keys = [(k, p) for k in [None, "", "x", "y", "Z"] for p in [None, 1, 2, 3] if draw.random() < 0.7]
        return {k: (draw.choice([None, "", "t", "T"]), draw.choice([None, 0.0, 1.5])) for k in keys}

    def frame(rows):
        return spark.createDataFrame([(draw.randrange(99), *k, *v) for k, v in rows.items()], SCHEMA)

    old, new = state(), state()
    want = {}
    for key in old.keys() | new.keys():
        if key not in old:
            want[key] = ("added", [], *new[key])
        elif key not in new:
            want[key] = ("removed", [], None, None)
        elif old[key] != new[key]:
            names = sorted(n for n, a, b in zip("ba", old[key], new[key]) if a != b)
            want[key] = ("changed", names, *new[key])
    found = keyed_changes(frame(old), frame(new), ["k", "part"], ["id"])
    assert found.columns == ["change", "changed_columns", "k", "part", "b", "a"]
    assert {(r.k, r.part): (r.change, r.changed_columns, r.b, r.a) for r in found.collect()} == want
    assert {c for c, *_ in want.values()} == {"added", "removed", "changed"}
    assert keyed_changes(frame(new), frame(new), ["k", "part"], ["id"]).count() == 0
    assert keyed_changes(frame({}), frame({}), ["k", "part"]).count() == 0


def test_changes_lead_from_the_old_warehouse_to_the_new(spark, odd):
    src = _src(spark, odd)
    old, new = Warehouse(TimeCut(src, "2025-04-01 00:00:00")), Warehouse(src)
    store = TableStore(spark, new_run_dir(spark, "changes-test"))
    listed = write_changes(store, old, new).collect()
    assert len({(r.table_name, *r.row_key) for r in listed}) == len(listed) > 0
    for name, keys in TABLE_KEYS.items():
        columns = [c for c in getattr(new, name).columns if c != "id"]
        rows = {tuple(r[k] for k in keys): tuple(r) for r in getattr(old, name).select(*columns).collect()}
        for r in store.read(f"{name}_changes").collect():
            key = tuple(r[k] for k in keys)
            assert (key in rows) == (r.change != "added")
            rows.pop(key, None)
            if r.change != "removed":
                rows[key] = tuple(r[c] for c in columns)
        assert set(rows.values()) == {tuple(r) for r in getattr(new, name).select(*columns).collect()}


def test_both_states_read_orders_and_deliveries_once(spark, odd, monkeypatch):
    read, write = [], TableStore.write

    def noted(store, name, df, *more):
        read.extend({f.split("/")[-1] for f in df.inputFiles()})
        return write(store, name, df, *more)

    monkeypatch.setattr(TableStore, "write", noted)
    src = _src(spark, odd)
    write_changes(TableStore(spark, new_run_dir(spark, "changes-reads")), Warehouse(TimeCut(src, "2025-04-01 00:00:00")), Warehouse(src))
    assert read.count("order_docs.parquet") == read.count("delivery_feed.parquet") == 2
