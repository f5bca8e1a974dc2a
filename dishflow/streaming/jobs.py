"""Streaming versions of the staging, warehouse and mart loads.

Every source is read as its own stream; each micro-batch is staged and the
warehouse steps that depend on it run right after, through the same
``Jobs`` used in batch. Because every step merges by key, retries held-back
orders and recomputes what a batch touched, the final tables equal the
batch result for any interleaving of the streams and any split into
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishflow import schemas
from dishflow.operators.buckets import merge_into_buckets
from dishflow.operators.conform import conform_to_schema
from dishflow.operators.ids import next_base, number_rows
from dishflow.operators.store import TableStore
from dishflow.plans import marts
from dishflow.plans import warehouse as W
from dishflow.plans.jobs import Jobs
from dishflow.plans.staging import readable_objects, unreadable_objects
from dishflow.sources import SourceTables
from dishflow.streaming.upsert import read_stream, run_available

EVENT_ORDER = ("ts", "event_id", "event_type", "value", "props")


class StreamJobs:
    """Streams of the raw sources below ``root`` folded into tables below ``run_dir``."""

    def __init__(self, spark: SparkSession, root: str, run_dir: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.root = root
        self.run_dir = run_dir.rstrip("/")
        self.max_files = max_files_per_trigger
        self.store = TableStore(spark, f"{self.run_dir}/tables")
        self.sources = SourceTables(spark, root)
        self.jobs = Jobs(self.store, self.sources)
        self.jobs.track_changed_orders = True

    def _run(self, source: str, on_batch, name: str | None = None) -> None:
        stream = read_stream(self.spark, self.root, source, self.max_files)
        run_available(stream, on_batch, f"{self.run_dir}/checkpoints/{name or source}")

    # ------------------------------------------------------------ staging streams
    def stage_bonus_events(self, after=None) -> None:
        """Stage outbox rows and keep their product payments, flattened once,
        in a table keyed by (event, position); ``after`` gets the orders named."""
        def on_batch(batch: DataFrame, epoch: int) -> None:
            rows = conform_to_schema(batch, schemas.BONUS_OUTBOX)
            self.jobs.merge("bonussystem_events", rows, ["id"])
            pays = W.bonus_payments(rows)
            self.jobs.merge("bonus_payments", pays, ["event_id", "pos"])
            if after:
                after(pays.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("order_key")))
        self._run("bonus_outbox", on_batch)

    def _doc_batch(self, source: str, table: str, schema, seq: bool, after=None):
        def on_batch(batch: DataFrame, epoch: int) -> None:
            self.jobs.merge_documents(table, batch, schema, seq)
            if after:
                touched = batch.select(F.col("_id").alias("order_key")) if source == "order_docs" else None
                after(touched)
        return on_batch

    def stage_order_docs(self, after=None) -> None:
        self._run("order_docs", self._doc_batch("order_docs", "ordersystem_orders", schemas.ORDER_DOCS, True, after))

    def stage_user_docs(self, after=None) -> None:
        self._run("user_docs", self._doc_batch("user_docs", "ordersystem_users", schemas.USER_DOCS, True, after))

    def stage_restaurant_docs(self, after=None) -> None:
        self._run("restaurant_docs", self._doc_batch("restaurant_docs", "ordersystem_restaurants",
                                                     schemas.RESTAURANT_DOCS, True, after))

    def stage_deliveries(self, after=None) -> None:
        """Latest body per delivery; unreadable rows go to a quarantine table."""
        def on_batch(batch: DataFrame, epoch: int) -> None:
            bad = unreadable_objects(batch, "delivery_id")
            if bad.limit(1).count():
                old = self.store.read("deliveries_quarantine")
                self.store.write("deliveries_quarantine", bad if old is None else old.unionByName(bad).distinct())
            self.jobs.merge_api_objects("deliverysystem_deliveries", batch, "delivery_id")
            if after:
                after(readable_objects(batch, "delivery_id").select(F.col("object_id").alias("delivery_key")))
        self._run("delivery_feed", on_batch)

    def stage_courier_feed(self, after=None) -> None:
        """Courier responses are kept whole: the courier dimension takes the
        latest valid name across all of them."""
        def on_batch(batch: DataFrame, epoch: int) -> None:
            old = self.store.read("courier_responses")
            self.store.write("courier_responses", batch if old is None else old.unionByName(batch).distinct())
            self.jobs.merge_api_objects("deliverysystem_couriers", batch, "_id")
            if after:
                after(None)
        self._run("courier_feed", on_batch)

    def upsert_events(self) -> None:
        order = [F.desc_nulls_last(c) for c in EVENT_ORDER]

        def on_batch(batch: DataFrame, epoch: int) -> None:
            rows = batch.where(F.col("user_id").isNotNull()).select(
                "user_id", "event_id", "ts", "event_type", "value", "props")
            merge_into_buckets(self.store, "events_latest", rows, ["user_id"], order=order, keep_newer_target=True)
        self._run("events", on_batch)

    # ------------------------------------------------------------ warehouse after each micro-batch
    def refresh_order_dims(self, touched: DataFrame | None = None) -> None:
        self.jobs.load_dm_users()
        self.jobs.load_dm_restaurants()
        self.jobs.load_dm_timestamps()
        self.jobs.load_dm_orders()

    def _touched_orders(self, touched: DataFrame | None) -> DataFrame | None:
        parts = [df for df in (touched, self.store.read("changed_orders")) if df is not None]
        if not parts:
            return None
        keys = parts[0]
        for p in parts[1:]:
            keys = keys.unionByName(p)
        return keys.distinct()

    def _clear(self, table: str) -> None:
        """Everything that follows from the changes noted in ``table`` is written."""
        waiting = self.store.read(table)
        if waiting is not None:
            self.store.write(table, waiting.limit(0))

    def refresh_sales(self, touched: DataFrame | None = None) -> None:
        self._refresh_sales(touched)
        self._clear("changed_orders")

    def _refresh_sales(self, touched: DataFrame | None) -> DataFrame | None:
        """Dimensions, then sales of the orders this micro-batch touched (its
        own orders, orders its payments name, orders newly released into the
        order dimension), merged on (order, product). Returns those orders."""
        self.refresh_order_dims()
        self.jobs.load_dm_products()
        keys = self._touched_orders(touched)
        staged, dm_orders = self.store.read("orders_parsed"), self.store.read("dm_orders")
        products, pays = self.store.read("dm_products"), self.store.read("bonus_payments")
        if keys is None or staged is None or dm_orders is None or products is None or pays is None:
            return keys
        orders = staged.join(keys.select(F.col("order_key").alias("_id")), "_id", "left_semi").join(dm_orders.select(F.col("order_key").alias("_id")), "_id", "left_semi")
        pays = pays.join(keys.select(F.col("order_key").alias("order_id")), "order_id", "left_semi")
        sales = W.fct_product_sales(orders, products, pays)
        self.jobs.merge("fct_product_sales", sales, ["order_key", "product_key"])
        return keys

    def refresh_settlement(self, touched: DataFrame | None = None) -> None:
        """Sales of touched orders, then every restaurant-day holding one of them
        recomputed whole and swapped in."""
        keys = self._refresh_sales(touched)
        orders, sales = self.store.read("dm_orders"), self.store.read("fct_product_sales")
        if keys is None or orders is None or sales is None:
            return
        days = (orders.join(keys, "order_key", "left_semi")
                      .select("restaurant_key", F.to_date("ts").alias("settlement_date")).distinct())
        in_scope = orders.join(days, (orders.restaurant_key == days.restaurant_key)
                               & (F.to_date(orders.ts) == days.settlement_date), "left_semi")
        fresh = marts.settlement_report(in_scope, sales, self.store.read("dm_restaurants"))
        self._swap("dm_settlement_report", fresh, days, Jobs.SETTLEMENT_KEYS, ["restaurant_name"])
        self._clear("changed_orders")

    def refresh_ledger(self, touched: DataFrame | None = None) -> None:
        """Order and courier dimensions, the deliveries this micro-batch touched
        (plus held-back ones), then every courier-month they were in before or
        after recomputed whole, since one late rating can move the month's tier."""
        responses = self.store.read("courier_responses")
        if responses is None:
            return
        self.refresh_order_dims()
        self._clear("changed_orders")
        self.jobs.src = _WithCouriers(self.sources, responses)
        self.jobs.load_dm_couriers()
        self.jobs.load_deliveries(touched)
        changed = self.store.read("changed_deliveries")
        if changed is None:
            return
        keys = changed.select("courier_key", F.year("ts").alias("settlement_year"),
                              F.month("ts").alias("settlement_month")).distinct()
        fct = self.store.read("fct_deliveries")
        in_scope = fct.join(keys, (fct.courier_key == keys.courier_key) & (F.year(fct.ts) == keys.settlement_year)
                            & (F.month(fct.ts) == keys.settlement_month), "left_semi")
        fresh = marts.courier_ledger(in_scope, self.store.read("dm_couriers")).drop("id")
        self._swap("dm_courier_ledger", fresh, keys, Jobs.LEDGER_KEYS, ["courier_name"], with_ids=True)
        self._clear("changed_deliveries")

    def _swap(self, table: str, fresh: DataFrame, keys: DataFrame, grain: list[str], keep_first: list[str],
              with_ids: bool = False) -> None:
        """Replace the rows of the touched ``keys`` by ``fresh``; ``keep_first``
        columns and ids of rows that existed keep their old value. A touched key
        with no fresh row is removed."""
        target = self.store.read(table)
        if target is None:
            out = number_rows(fresh, grain, 1).select("id", *fresh.columns) if with_ids else fresh
            self.store.write(table, out)
            return
        kept = target.join(keys, grain, "left_anti")
        olds = target.select(*grain, *[F.col(c).alias(f"__old_{c}") for c in keep_first + (["id"] if with_ids else [])])
        f = fresh.join(olds, grain, "left")
        for c in keep_first:
            f = f.withColumn(c, F.coalesce(F.col(f"__old_{c}"), F.col(c)))
        if with_ids:
            new = number_rows(f.where(F.col("__old_id").isNull()), grain, next_base(target, "id"))
            f = f.where(F.col("__old_id").isNotNull()).withColumn("id", F.col("__old_id")).unionByName(new)
        f = f.select(*target.columns)
        self.store.write(table, kept.unionByName(f))


class _WithCouriers:
    """Raw sources with the courier responses received so far."""

    def __init__(self, src, courier_feed: DataFrame):
        self._src = src
        self.courier_feed = courier_feed

    def __getattr__(self, name):
        return getattr(self._src, name)
