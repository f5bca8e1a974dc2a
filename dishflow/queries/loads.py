"""Loads into written tables: staging jobs, warehouse and mart runs, cursor
increments and keyed merges. Each call works in a fresh folder below the
session's shared folder (``spark.checkpoint.dir``) and starts from empty state."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishflow import schemas
from dishflow.operators import incremental as I
from dishflow.operators.ids import number_by_batch
from dishflow.operators.merge import upsert, upsert_partial
from dishflow.operators.store import CursorStore, TableStore
from dishflow.plans.adjustments import LINES_TABLE, paid_ledger, post_adjustments
from dishflow.plans.changes import write_changes
from dishflow.plans.jobs import API_SOURCES, DOCUMENT_SOURCES, ID_SOURCES, Jobs
from dishflow.plans.model import TimeCut, Warehouse
from dishflow.queries.warehouse import _src
from dishflow.session import new_run_dir

# Order of events in the shared event table, nulls sorting first.
EVENT_ORDER = ("ts", "event_id", "event_type", "value", "props")


def _jobs(spark: SparkSession, root: str, name: str, batch_limit: int | None = None, **options) -> Jobs:
    return Jobs(TableStore(spark, new_run_dir(spark, name)), _src(spark, root), batch_limit, **options)


def _staged(jobs: Jobs, table: str, schema) -> DataFrame:
    """A staged table; an empty one when its source had no rows."""
    found = jobs.store.read(table)
    return jobs.store.spark.createDataFrame([], schema) if found is None else found


STAGED_DOCUMENTS = "id long, object_id string, object_value string, update_ts timestamp_ntz, load_seq long"
STAGED_OBJECTS = "id long, object_id string, object_value string, fetched_at timestamp_ntz"


def _summary(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


# ------------------------------------------------------------------ staging tables
def _stage_id_table(spark, root, index):
    jobs = _jobs(spark, root, "stage")
    wf, table, source, schema = ID_SOURCES[index]
    jobs.stage_by_id(wf, table, getattr(jobs.src, source), schema)
    return _staged(jobs, table, schema)


def stage_bonus_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Stage loyalty tiers past the id cursor; returns the staged table."""
    return _stage_id_table(spark, root, 0)


def stage_bonus_users(spark: SparkSession, root: str) -> DataFrame:
    """Stage loyalty accounts past the id cursor; returns the staged table."""
    return _stage_id_table(spark, root, 1)


def stage_bonus_events(spark: SparkSession, root: str) -> DataFrame:
    """Stage every outbox event past the id cursor; returns the staged table."""
    return _stage_id_table(spark, root, 2)


def _stage_doc_table(spark, root, wf, table, source, schema, seq):
    jobs = _jobs(spark, root, "stage")
    jobs.stage_documents(wf, table, getattr(jobs.src, source), schema, seq)
    return _staged(jobs, table, STAGED_DOCUMENTS)


def stage_restaurant_docs(spark: SparkSession, root: str) -> DataFrame:
    """Stage restaurant documents as canonical JSON past the time cursor."""
    return _stage_doc_table(spark, root, "stg_restaurants", "ordersystem_restaurants", "restaurant_docs",
                            schemas.RESTAURANT_DOCS, True).drop("load_seq")


def stage_user_docs(spark: SparkSession, root: str) -> DataFrame:
    """Stage user documents as canonical JSON past the time cursor."""
    return _stage_doc_table(spark, root, "stg_users", "ordersystem_users", "user_docs", schemas.USER_DOCS,
                            True).drop("load_seq")


def stage_order_docs(spark: SparkSession, root: str) -> DataFrame:
    """Stage order documents with stable ids and load sequences past the time cursor."""
    return _stage_doc_table(spark, root, "stg_orders", "ordersystem_orders", "order_docs", schemas.ORDER_DOCS, True)


def _stage_api_table(spark, root, table, source, field):
    jobs = _jobs(spark, root, "stage")
    jobs.stage_api(table, getattr(jobs.src, source), field)
    return _staged(jobs, table, STAGED_OBJECTS).select("id", "object_id", "object_value")


def stage_couriers(spark: SparkSession, root: str) -> DataFrame:
    """Stage the latest courier body per id from all pages."""
    return _stage_api_table(spark, root, "deliverysystem_couriers", "courier_feed", "_id")


def stage_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stage the latest delivery body per id from all pages."""
    return _stage_api_table(spark, root, "deliverysystem_deliveries", "delivery_feed", "delivery_id")


# ------------------------------------------------------------------ runs
def bonus_staging_run(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty staging run from empty state: rows and cursor per staged table."""
    jobs = _jobs(spark, root, "bonus-staging")
    jobs.run_bonus_staging()
    rows = []
    for wf, table, _, _ in ID_SOURCES:
        n = jobs.store.read(table).count()
        rows.append((table, n, int(jobs.cursors.get(wf))))
    return _summary(spark, rows, "table_name string, rows bigint, cursor bigint")


def order_staging_run(spark: SparkSession, root: str) -> DataFrame:
    """Document staging run from empty state: rows and (time, key) cursor per table."""
    jobs = _jobs(spark, root, "order-staging", documents_from=I.INITIAL_TIME_CURSOR)
    jobs.run_order_staging()
    rows = []
    for wf, table, _, _, _ in DOCUMENT_SOURCES:
        n = jobs.store.read(table).count()
        ts, key = jobs.cursors.get(wf).split("|", 1)
        rows.append((table, n, ts, key))
    return _summary(spark, rows, "table_name string, rows bigint, cursor_ts string, cursor_key string").withColumn(
        "cursor_ts", F.col("cursor_ts").cast("timestamp_ntz"))


def delivery_api_staging_run(spark: SparkSession, root: str) -> DataFrame:
    """Courier-service staging run: objects and pages read per feed."""
    jobs = _jobs(spark, root, "api-staging")
    pages = jobs.run_api_staging(stop_at_gap=True)
    rows = []
    for table, _, _ in API_SOURCES:
        rows.append((table, jobs.store.read(table).count(), pages[table].count()))
    return _summary(spark, rows, "table_name string, rows bigint, pages bigint")


def _warehouse_jobs(spark, root, name) -> Jobs:
    jobs = _jobs(spark, root, name)
    jobs.run_bonus_staging()
    jobs.run_order_staging()
    jobs.run_order_warehouse()
    return jobs


ORDER_TABLES = ("dm_users", "dm_restaurants", "dm_timestamps", "dm_products", "dm_orders", "fct_product_sales")
DELIVERY_TABLES = ("dm_couriers", "dm_deliveries", "fct_deliveries")


def order_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Staging and the order warehouse run: rows per warehouse table."""
    jobs = _warehouse_jobs(spark, root, "order-warehouse")
    return _summary(spark, [(t, jobs.store.read(t).count()) for t in ORDER_TABLES], "table_name string, rows bigint")


def delivery_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Staging, the order run and the delivery warehouse run: rows per table."""
    jobs = _warehouse_jobs(spark, root, "delivery-warehouse")
    jobs.run_api_staging()
    jobs.run_delivery_warehouse()
    return _summary(spark, [(t, jobs.store.read(t).count()) for t in DELIVERY_TABLES],
                    "table_name string, rows bigint")


def marts_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Everything from empty state, then both marts: rows, totals and rewards."""
    jobs = _warehouse_jobs(spark, root, "marts")
    jobs.run_api_staging()
    jobs.run_delivery_warehouse()
    jobs.run_marts()
    rows = []
    for mart, reward in (("dm_settlement_report", "restaurant_reward_sum"), ("dm_courier_ledger", "courier_reward_sum")):
        r = jobs.store.read(mart).agg(F.count(F.lit(1)), F.sum("orders_total_sum"), F.sum(reward)).first()
        rows.append((mart, int(r[0]), r[1] or Decimal(0), r[2] or Decimal(0)))
    return _summary(spark, rows, "mart string, rows bigint, total decimal(20,2), reward decimal(20,2)")


def load_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Cursor state after staging every source completely."""
    jobs = _jobs(spark, root, "cursors")
    jobs.run_bonus_staging()
    jobs.run_order_staging()
    return jobs.cursors.table().where(F.col("workflow_key").startswith("stg_"))


def refresh_and_merge(spark: SparkSession, root: str, cutoff: str = "2025-04-01 00:00:00",
                      replace: bool = False) -> DataFrame:
    """Settlement refreshed before ``cutoff`` and then over all history, merged
    on its grain: measures update, names keep their first value, and keys that
    vanished keep their rows (``replace`` returns the second refresh alone)."""
    src = _src(spark, root)
    store = TableStore(spark, new_run_dir(spark, "refresh"))
    first = Warehouse(TimeCut(src, cutoff)).settlement_report
    store.write("dm_settlement_report", first)
    second = Warehouse(src).settlement_report
    target = None if replace else store.read("dm_settlement_report")
    merged = upsert_partial(target, second, Jobs.SETTLEMENT_KEYS, Jobs.SETTLEMENT_MEASURES)
    store.write("dm_settlement_report", merged)
    return store.read("dm_settlement_report").drop("restaurant_id")


def courier_payout_adjustments(spark: SparkSession, root: str, payout_day: int = 10) -> DataFrame:
    """Correction lines of courier pay: what today's ledger owes beyond, or short of, what
    each month paid out from what was known on ``payout_day`` of the next month."""
    src = _src(spark, root)
    store = TableStore(spark, new_run_dir(spark, "adjustments"))
    post_adjustments(store, paid_ledger(src, payout_day), Warehouse(src).courier_ledger)
    return store.read(LINES_TABLE)


def warehouse_changes(spark: SparkSession, root: str, since: str = "2025-04-01 00:00:00") -> DataFrame:
    """Every warehouse row added, changed or removed since what was known before ``since``; also
    writes the new values, one table of changes per warehouse table."""
    src = _src(spark, root)
    return write_changes(TableStore(spark, new_run_dir(spark, "changes")), Warehouse(TimeCut(src, since)), Warehouse(src))


# ------------------------------------------------------------------ increments and drains
def increment_by_id(spark: SparkSession, root: str, cursor: int = -1, limit: int = 1000) -> DataFrame:
    """The next capped batch of outbox rows past an id cursor, with the new cursor."""
    src = _src(spark, root)
    store = TableStore(spark, new_run_dir(spark, "increment-id"))
    batch, top = I.id_batch(src.bonus_outbox, cursor, limit)
    if top is None:
        return batch.withColumn("new_cursor", F.lit(cursor).cast("long"))
    store.write("batch", batch)
    CursorStore(store).save("outbox", str(top))
    return store.read("batch").withColumn("new_cursor", F.lit(top).cast("long"))


def increment_by_time(spark: SparkSession, root: str, cursor_ts: str = "2025-03-01 00:00:00",
                      cursor_key: str = "", limit: int = 10000) -> DataFrame:
    """The next capped batch of document versions past a (time, key) cursor."""
    src = _src(spark, root)
    store = TableStore(spark, new_run_dir(spark, "increment-time"))
    batch, top = I.time_batch(src.order_docs, cursor_ts, cursor_key, limit)
    versions = batch.select(F.col("_id").alias("object_id"), "update_ts").distinct()
    if top is None:
        return versions.select("object_id", "update_ts", F.lit(cursor_ts).cast("timestamp_ntz").alias("cursor_ts"),
                               F.lit(cursor_key).alias("cursor_key"))
    store.write("batch", versions)
    CursorStore(store).save("order_docs", f"{top[0]}|{top[1]}")
    return store.read("batch").select("object_id", "update_ts", F.lit(top[0]).cast("timestamp_ntz").alias("cursor_ts"),
                                      F.lit(top[1]).alias("cursor_key"))


def drain_outbox_in_batches(spark: SparkSession, root: str, limit: int = 100_000) -> DataFrame:
    """Outbox staged in capped id batches until empty: one row per batch."""
    jobs = _jobs(spark, root, "drain-outbox", batch_limit=limit)
    batches = jobs.stage_by_id("stg_bonus_events", "bonussystem_events", jobs.src.bonus_outbox, schemas.BONUS_OUTBOX)
    rows = [(i + 1, n, first, last) for i, (n, first, last) in enumerate(batches)]
    return _summary(spark, rows, "batch_no int, rows bigint, first_id bigint, last_id bigint")


def drain_order_docs_in_batches(spark: SparkSession, root: str, limit: int = 10_000) -> DataFrame:
    """Order documents staged in capped (time, key) batches until empty."""
    jobs = _jobs(spark, root, "drain-orders", batch_limit=limit, documents_from=I.INITIAL_TIME_CURSOR)
    batches = jobs.stage_documents("stg_orders", "ordersystem_orders", jobs.src.order_docs, schemas.ORDER_DOCS, True)
    rows = [(i + 1, n, first[0], first[1], last[0], last[1]) for i, (n, first, last) in enumerate(batches)]
    return _summary(spark, rows, "batch_no int, rows bigint, first_ts timestamp_ntz, first_key string, "
                                 "last_ts timestamp_ntz, last_key string")


# ------------------------------------------------------------------ keyed merges of the shared events
def _event_batches(events: DataFrame) -> tuple[DataFrame, list]:
    # Events without a time sort first, so they form the first batch.
    keyed = events.where(F.col("user_id").isNotNull()).withColumn(
        "__batch", F.coalesce(F.date_format("ts", "yyyy-MM"), F.lit("0000-00")))
    months = [r[0] for r in keyed.select("__batch").distinct().orderBy("__batch").collect()]
    return keyed, months


def upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Fold monthly batches of events into the last event per user."""
    src = _src(spark, root)
    store = TableStore(spark, new_run_dir(spark, "upsert-latest"))
    keyed, months = _event_batches(src.events)
    order = [F.desc_nulls_last(c) for c in EVENT_ORDER]
    cols = ["user_id", "event_id", "ts", "event_type", "value", "props"]
    for m in months:
        batch = keyed.where(F.col("__batch") == m).select(*cols)
        store.write("events_latest", upsert(store.read("events_latest"), batch, ["user_id"], order,
                                            keep_newer_target=True))
    return store.read("events_latest")


def fold_partial(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge one batch of events into the per-user first/last state."""
    row = F.struct(*EVENT_ORDER)
    agg = batch.groupBy("user_id").agg(
        F.min_by(F.struct("event_id", "ts", "props"), row).alias("first"),
        F.max_by(F.struct("event_type", "value"), row).alias("last"),
        F.count(F.lit(1)).alias("n"))
    b = agg.select("user_id", F.col("first.event_id").alias("first_event_id"), F.col("first.ts").alias("first_ts"),
                   F.col("first.props").alias("props"), F.col("last.event_type").alias("event_type"),
                   F.col("last.value").alias("value"), (F.col("n") - 1).alias("updates"))
    if target is None:
        return b
    counts = target.select("user_id", F.col("updates").alias("__old_updates"))
    merged = upsert_partial(target, b, ["user_id"], ["event_type", "value"])
    add = b.select("user_id", (F.col("updates") + 1).alias("__added"))
    return (merged.join(counts, "user_id", "left").join(add, "user_id", "left")
                  .withColumn("updates", F.when(F.col("__old_updates").isNull(), F.col("updates"))
                              .otherwise(F.col("__old_updates") + F.coalesce(F.col("__added"), F.lit(0))))
                  .drop("__old_updates", "__added"))


def upsert_partial_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per user: kept columns from the first event, updated ones from the last."""
    src = _src(spark, root)
    store = TableStore(spark, new_run_dir(spark, "upsert-partial"))
    keyed, months = _event_batches(src.events)
    for m in months:
        batch = keyed.where(F.col("__batch") == m)
        store.write("events_partial", fold_partial(store.read("events_partial"), batch))
    out = store.read("events_partial")
    return out.select("user_id", "first_event_id", "first_ts", "props", "event_type", "value",
                      F.col("updates").cast("long"))


def upsert_with_stable_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order documents merged as daily batches: one id per document, earlier
    first-seen days always numbered below later ones."""
    docs = _src(spark, root).order_docs
    keys = docs.groupBy(F.col("_id").alias("object_id")).agg(
        F.min("update_ts").alias("first_update_ts"), F.max("update_ts").alias("update_ts"))
    keys = keys.withColumn("__day", F.to_date("first_update_ts"))
    return number_by_batch(keys, "object_id", "__day").select("object_id", "id", "first_update_ts", "update_ts")
