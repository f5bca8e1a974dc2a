"""Streams over split files equal the batch result, also across a restart."""

import tempfile
from pathlib import Path

from dishflow.plans import staging
from dishflow.plans.model import Warehouse
from dishflow.sources import SourceTables
from dishflow.streaming.jobs import StreamJobs


def _split_copy(spark, src_dir, names, parts=3):
    root = tempfile.mkdtemp(prefix="dishflow-stream-src-")
    src = SourceTables(spark, src_dir)
    for name in names:
        src.table(name).repartition(parts).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_staging_equals_batch_and_survives_restart(spark, sf0001):
    root = _split_copy(spark, sf0001, ["order_docs"], parts=3)
    files = sorted(Path(f"{root}/order_docs.parquet").glob("*.parquet"))
    held = files[-1].rename(files[-1].with_suffix(".hold"))
    run_dir = tempfile.mkdtemp(prefix="dishflow-stream-run-")
    StreamJobs(spark, root, run_dir, max_files_per_trigger=1).stage_order_docs()
    held.rename(held.with_suffix(".parquet"))
    s = StreamJobs(spark, root, run_dir, max_files_per_trigger=1)
    s.stage_order_docs()
    got = s.store.read("ordersystem_orders")
    want = staging.stage_documents(SourceTables(spark, sf0001).order_docs, __import__("dishflow").schemas.ORDER_DOCS)
    cols = ["object_id", "object_value", "update_ts"]
    assert _rows(got, cols) == _rows(want, cols)
    assert got.select("id").distinct().count() == got.count()


def test_stream_dm_orders_any_interleaving(spark, sf0001):
    root = _split_copy(spark, sf0001, ["order_docs", "user_docs", "restaurant_docs"], parts=2)
    s = StreamJobs(spark, root, tempfile.mkdtemp(prefix="dishflow-stream-run-"), max_files_per_trigger=1)
    s.stage_order_docs(after=s.refresh_order_dims)
    s.stage_user_docs(after=s.refresh_order_dims)
    s.stage_restaurant_docs(after=s.refresh_order_dims)
    cols = ["order_key", "order_status", "restaurant_key", "user_key", "ts"]
    assert _rows(s.store.read("dm_orders"), cols) == _rows(Warehouse(SourceTables(spark, sf0001)).dm_orders, cols)


def test_stream_upsert_events_equals_batch(spark, sf0001):
    from dishflow.queries.loads import upsert_latest
    root = _split_copy(spark, sf0001, ["events"], parts=4)
    s = StreamJobs(spark, root, tempfile.mkdtemp(prefix="dishflow-stream-run-"), max_files_per_trigger=1)
    s.upsert_events()
    cols = ["user_id", "event_id", "ts", "event_type", "value", "props"]
    assert _rows(s.store.read("events_latest"), cols) == _rows(upsert_latest(spark, sf0001), cols)


def test_stream_sales_and_settlement_equal_batch(spark, sf0001):
    names = ["order_docs", "user_docs", "restaurant_docs", "bonus_outbox"]
    root = _split_copy(spark, sf0001, names, parts=2)
    s = StreamJobs(spark, root, tempfile.mkdtemp(prefix="dishflow-stream-run-"), max_files_per_trigger=1)
    s.stage_bonus_events(after=s.refresh_settlement)
    s.stage_order_docs(after=s.refresh_settlement)
    s.stage_restaurant_docs(after=s.refresh_settlement)
    s.stage_user_docs(after=s.refresh_settlement)
    wh = Warehouse(SourceTables(spark, sf0001))
    sale_cols = ["order_key", "product_key", "count", "price", "total_sum", "bonus_payment", "bonus_grant"]
    assert _rows(s.store.read("fct_product_sales"), sale_cols) == _rows(wh.fct_product_sales, sale_cols)
    mart_cols = [c for c in wh.settlement_report.columns if c != "restaurant_id"]
    assert _rows(s.store.read("dm_settlement_report"), mart_cols) == _rows(wh.settlement_report, mart_cols)


def test_ledger_stream_resumes_from_its_checkpoint(spark, sf0001):
    names = ["order_docs", "user_docs", "restaurant_docs", "courier_feed", "delivery_feed"]
    root = _split_copy(spark, sf0001, names, parts=2)
    files = sorted(Path(f"{root}/delivery_feed.parquet").glob("*.parquet"))
    held = files[-1].rename(files[-1].with_suffix(".hold"))
    run_dir = tempfile.mkdtemp(prefix="dishflow-stream-run-")

    def run():
        s = StreamJobs(spark, root, run_dir)
        s.stage_restaurant_docs(after=s.refresh_order_dims)
        s.stage_user_docs(after=s.refresh_order_dims)
        s.stage_order_docs(after=lambda touched: s.refresh_ledger(None))
        s.stage_courier_feed(after=s.refresh_ledger)
        s.stage_deliveries(after=s.refresh_ledger)
        return s

    run()
    held.rename(held.with_suffix(".parquet"))
    s = run()
    want = Warehouse(SourceTables(spark, sf0001)).courier_ledger
    cols = [c for c in want.columns if c != "id"]
    assert _rows(s.store.read("dm_courier_ledger"), cols) == _rows(want, cols)
