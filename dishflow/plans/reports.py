"""Reconciliation and analysis reports over the warehouse and the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishflow.functions import json as J
from dishflow.functions.time import parse_ts_text
from dishflow.operators.latest import latest_per_key, latest_version
from dishflow.plans import marts
from dishflow.plans.joins import lookup
from dishflow.plans.model import TimeCut, Warehouse
from dishflow.plans.staging import readable_objects
from dishflow.plans import warehouse as W


def _bonus_orders(bonus_outbox: DataFrame) -> DataFrame:
    """Order ids named by readable bonus transactions, with event id and payload."""
    ev = bonus_outbox.where(F.col("event_type") == "bonus_transaction").withColumn("v", J.parse("event_value"))
    ev = ev.where(J.is_object(F.col("v")))
    return ev.select("id", J.field_text(F.col("v"), "order_id").alias("order_id"),
                     F.to_json(F.col("v")).alias("payload")).where(F.col("order_id").isNotNull())


def closed_orders_without_bonus(wh: Warehouse) -> DataFrame:
    closed = wh.dm_orders.where(F.col("order_status") == "CLOSED")
    missing = closed.join(wh.fct_product_sales.select("order_key"), "order_key", "left_anti")
    items = wh.orders.select(F.col("_id").alias("order_key"),
                             F.coalesce(F.size("order_items"), F.lit(0)).alias("__n"))
    items = items.select("order_key", F.when(F.col("__n") < 0, 0).otherwise(F.col("__n")).cast("int").alias("items"))
    named = _bonus_orders(wh.src.bonus_outbox).select(F.col("order_id").alias("order_key")).distinct()
    out = missing.join(items, "order_key").join(named.withColumn("has_bonus_event", F.lit(True)), "order_key", "left")
    return out.select("order_key", "restaurant_key", F.to_date("ts").alias("settlement_date"), "items",
                      F.coalesce("has_bonus_event", F.lit(False)).alias("has_bonus_event"))


def closed_orders_without_delivery(wh: Warehouse) -> DataFrame:
    closed = wh.dm_orders.where(F.col("order_status") == "CLOSED")
    delivered = wh.latest_deliveries.where(F.col("is_valid")).select(F.col("order_id").alias("order_key"))
    return closed.join(delivered, "order_key", "left_anti").select("order_key", "restaurant_key", "ts")


def deliveries_of_cancelled_orders(wh: Warehouse) -> DataFrame:
    cancelled = wh.dm_orders.where(F.col("order_status") == "CANCELLED").select("order_key")
    return (wh.fct_deliveries.join(cancelled, "order_key", "left_semi")
              .select("delivery_key", "order_key", "courier_key", "ts", "sum", "tip_sum"))


def product_price_variants(wh: Warehouse) -> DataFrame:
    v = wh.product_variants
    agg = (v.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.countDistinct("name").alias("names"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .where(F.col("variants") >= 2))
    chosen = wh.dm_products.select("product_id", F.col("product_price").alias("chosen_price"))
    return agg.join(chosen, "product_id").select(
        "product_id", F.col("variants").cast("long"), F.col("names").cast("long"), "min_price", "max_price",
        "chosen_price")


def duplicate_bonus_transactions(bonus_outbox: DataFrame) -> DataFrame:
    ev = _bonus_orders(bonus_outbox)
    return (ev.groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("events"), F.min("id").alias("first_id"), F.max("id").alias("kept_id"),
                   (F.countDistinct("payload") == 1).alias("identical"))
              .where(F.col("events") >= 2)
              .select("order_id", F.col("events").cast("long"), "first_id", "kept_id", "identical"))


def courier_renames(courier_feed: DataFrame) -> DataFrame:
    rows = W.valid_couriers(courier_feed).select("object_id", "fetched_at", "page_offset", "name")
    order = F.struct("fetched_at", "page_offset")
    per = (rows.groupBy("object_id")
               .agg(F.countDistinct("name").alias("names"), F.min_by("name", order).alias("first_name"),
                    F.max_by("name", order).alias("last_name"))
               .where(F.col("names") >= 2))
    renamed = (rows.join(per.select("object_id", "first_name"), "object_id")
                   .where(F.col("name") != F.col("first_name"))
                   .groupBy("object_id").agg(F.min("fetched_at").alias("renamed_at")))
    return per.join(renamed, "object_id").select(F.col("object_id").alias("courier_id"),
                                                 F.col("names").cast("long"), "first_name", "last_name", "renamed_at")


def timestamp_collisions(order_docs: DataFrame) -> DataFrame:
    latest = latest_version(order_docs)
    return (latest.groupBy(F.col("date").alias("ts"))
                  .agg(F.count(F.lit(1)).alias("orders"), F.min("_id").alias("min_order_key"))
                  .where(F.col("orders") >= 2)
                  .select("ts", F.col("orders").cast("long"), "min_order_key"))


def week_window(fetched_at):
    """Half-open request window of a weekly run: [date - 7 days, date) at 00:00."""
    end = F.to_date(fetched_at).cast("timestamp_ntz")
    return end - F.make_dt_interval(F.lit(7)), end


def delivery_window_fetch(delivery_feed: DataFrame, run_date: str) -> DataFrame:
    """Deliveries a weekly run on ``run_date`` requests: order time in the
    half-open week before it, one row per delivery from its latest response."""
    typed = W.delivery_objects(delivery_feed)
    end = F.lit(run_date).cast("date").cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(7))
    ok = typed.where(F.col("is_object") & F.col("delivery_id_text").isNotNull() & F.col("order_ts").isNotNull()
                     & (F.col("order_ts") >= start) & (F.col("order_ts") < end))
    latest = latest_per_key(ok, ["delivery_id_text"], [F.desc("fetched_at"), F.desc("page_offset"), F.desc("body")])
    return latest.select(F.col("delivery_id_text").alias("delivery_id"), "order_ts",
                         F.col("courier_id_text").alias("courier_id"), F.col("order_id_text").alias("order_id"))


def weekly_delivery_windows(delivery_feed: DataFrame) -> DataFrame:
    """Per weekly response: its window, deliveries fetched, deliveries whose order
    time falls in the window (over all responses), fetched ones outside it, and
    in-window Sundays.

    Each delivery maps to the seven run dates whose window can hold it, then
    equi-joins the response dates: a fan-out of at most seven, no range join.
    """
    readable = readable_objects(delivery_feed, "delivery_id")
    typed = readable.select("fetched_at", F.col("object_id").alias("delivery_id"),
                            parse_ts_text(J.field_text(F.col("v"), "order_ts")).alias("order_ts"))
    responses = delivery_feed.select("fetched_at").distinct()
    responses = responses.select("fetched_at", *[c.alias(n) for c, n in zip(week_window("fetched_at"),
                                                                              ("window_start", "window_end"))])
    per_resp = typed.join(responses, "fetched_at").groupBy("fetched_at").agg(
        F.countDistinct("delivery_id").alias("fetched"),
        F.countDistinct(F.when((F.col("order_ts") < F.col("window_start")) | (F.col("order_ts") >= F.col("window_end")),
                               F.col("delivery_id"))).alias("outside"))
    dated = typed.where(F.col("order_ts").isNotNull()).select("delivery_id", "order_ts").distinct()
    cand = dated.select("delivery_id", "order_ts",
                        F.explode(F.sequence(F.date_add(F.to_date("order_ts"), 1),
                                             F.date_add(F.to_date("order_ts"), 7))).alias("run_date"))
    run_dates = responses.select("fetched_at", F.to_date("fetched_at").alias("run_date"))
    hits = lookup(cand, run_dates, ["run_date"]).groupBy("fetched_at").agg(
        F.countDistinct("delivery_id").alias("in_window"),
        F.countDistinct(F.when(F.dayofweek("order_ts") == 1, F.col("delivery_id"))).alias("sundays"))
    out = responses.join(per_resp, "fetched_at", "left").join(hits, "fetched_at", "left")
    return out.select("fetched_at", "window_start", "window_end",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("fetched", "in_window", "outside", "sundays")])


def late_order_restatements(order_docs: DataFrame) -> DataFrame:
    latest = latest_version(order_docs).where(F.col("final_status").isin("CLOSED", "CANCELLED"))
    late = latest.where(F.col("update_ts") >= F.col("date") + F.make_dt_interval(F.lit(0), F.lit(24)))
    return late.select(F.col("_id").alias("order_key"), "final_status", F.col("restaurant.id").alias("restaurant_key"),
                       F.col("date").alias("placed_at"), F.col("update_ts").alias("final_at"),
                       F.expr("timestampdiff(HOUR, date, update_ts)").cast("long").alias("lag_hours"),
                       F.to_date("date").alias("settlement_date"))


def approx_distinct_users(wh: Warehouse, log_registers: int = 14) -> DataFrame:
    """Distinct customers per restaurant and month of closed orders, from HyperLogLog
    sketches of 2**``log_registers`` registers that merge before the shuffle. Small groups are
    counted exactly; the relative standard error of large ones is below one per cent."""
    closed = wh.dm_orders.where(F.col("order_status") == "CLOSED")
    return (closed.groupBy("restaurant_key", F.year("ts").alias("year"), F.month("ts").alias("month"))
                  .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                       F.hll_sketch_estimate(F.hll_sketch_agg("user_key", log_registers)).cast("double").alias("users_est")))


def approx_delivery_sum_quantiles(wh: Warehouse, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of delivery sums per courier and month; the
    returned values occur in the data, with rank error at most n / accuracy."""
    f = wh.fct_deliveries
    return (f.groupBy("courier_key", F.year("ts").alias("year"), F.month("ts").alias("month"))
             .agg(F.count(F.lit(1)).cast("long").alias("n"),
                  F.percentile_approx("sum", 0.5, accuracy).alias("p50"),
                  F.percentile_approx("sum", 0.9, accuracy).alias("p90")))


def ledger_restated_months(src, cutoff: str) -> DataFrame:
    """Courier-months of a ledger computed from responses fetched before
    ``cutoff`` whose pay changes once every response is included."""
    keys = ["courier_key", "settlement_year", "settlement_month"]
    cut = TimeCut(src, cutoff, whole=("order_docs", "user_docs", "restaurant_docs", "bonus_outbox"))
    wa, wb = Warehouse(cut), Warehouse(src)
    a = marts.courier_ledger(wa.fct_deliveries, wa.dm_couriers, with_tier=True).drop("id")
    b = marts.courier_ledger(wb.fct_deliveries, wb.dm_couriers, with_tier=True).drop("id")
    cols = ["orders_count", "rate_avg", "courier_reward_sum", "courier_order_sum", "courier_tips_sum", "tier"]
    ja = a.select(*keys, *[F.col(c).alias(f"{c}_a") for c in cols])
    jb = b.select(*keys, *[F.col(c).alias(f"{c}_b") for c in cols])
    j = ja.join(jb, keys, "left")
    changed = (F.col("orders_count_b").isNull()
               | ~F.col("courier_order_sum_a").eqNullSafe(F.col("courier_order_sum_b"))
               | ~F.col("courier_tips_sum_a").eqNullSafe(F.col("courier_tips_sum_b"))
               | ~F.col("rate_avg_a").eqNullSafe(F.col("rate_avg_b"))
               | ~F.col("orders_count_a").eqNullSafe(F.col("orders_count_b")))
    return j.where(changed).select(*keys, "orders_count_a", "orders_count_b", "rate_avg_a", "rate_avg_b",
                                   F.col("courier_reward_sum_a").alias("reward_a"),
                                   F.col("courier_reward_sum_b").alias("reward_b"),
                                   (~F.col("tier_a").eqNullSafe(F.col("tier_b"))).alias("tier_changed"))


def _space_case_folded(col):
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def menu_price_drift(order_docs: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """Ordered items that differ from the restaurant menu in force when the
    order was placed: dish missing from that menu, a name differing only by
    case or spacing, another name, or another price.

    The menu version in force is found with an as-of join done as an
    equi-join: orders join on (restaurant, day of placement) with the version
    in force when that day began and those that came during it, and the one
    whose validity interval holds the placement time is kept. Only days with
    orders are listed; the window that finds their first version holds a row per
    day and version of a restaurant, not per order, so the busiest one is not one task.
    """
    versions = restaurant_docs.dropDuplicates(["_id", "update_ts"]).select(
        F.col("_id").alias("restaurant_key"), F.col("update_ts").alias("valid_from"), "menu")
    w = Window.partitionBy("restaurant_key").orderBy("valid_from")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(w))
    orders = latest_version(order_docs).select(
        F.col("_id").alias("order_key"), F.col("restaurant.id").alias("restaurant_key"), "date", "order_items")
    placed = orders.select("order_key", "restaurant_key", "date", F.to_date("date").alias("day"))
    span = F.struct("valid_from", "valid_to")
    began = versions.select("restaurant_key", F.to_date("valid_from").alias("day"), F.col("valid_from").alias("at"), span.alias("span"))
    opened = placed.select("restaurant_key", "day").distinct().select(
        "restaurant_key", "day", F.col("day").cast("timestamp_ntz").alias("at"), F.lit(None).cast(began.schema["span"].dataType).alias("span"))
    # A version that begins at midnight sorts after the day's own row and counts as one that came during it.
    so_far = Window.partitionBy("restaurant_key").orderBy("at", F.col("span").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = opened.unionByName(began).withColumn("span", F.last("span", ignorenulls=True).over(so_far)).where(
        F.col("span").isNotNull()).select("restaurant_key", "day", "span.*")
    # Both lists grow with the restaurants and look smaller to the optimizer than they are, so neither is broadcast.
    in_force = (placed.join(days.hint("merge"), ["restaurant_key", "day"])
                      .where((F.col("valid_from") <= F.col("date"))
                             & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to"))))
                      .select("order_key", "restaurant_key", "valid_from"))
    dishes = versions.select("restaurant_key", "valid_from", F.explode("menu").alias("d")).select(
        "restaurant_key", "valid_from", F.col("d._id").alias("product_id"), F.col("d.name").alias("menu_name"),
        F.col("d.price").alias("menu_price"))
    items = W.order_items(orders.select(F.col("order_key").alias("_id"),
                                        F.struct(F.col("restaurant_key").alias("id")).alias("restaurant"),
                                        F.lit(None).cast("string").alias("final_status"),
                                        F.lit(None).cast("timestamp_ntz").alias("update_ts"), "order_items"))
    items = items.where(F.col("product_id").isNotNull()).join(in_force, ["order_key", "restaurant_key"])
    matched = items.join(dishes.hint("merge"), ["restaurant_key", "valid_from", "product_id"], "left")
    on_menu = F.col("menu_name").isNotNull() | F.col("menu_price").isNotNull()
    name_differs = on_menu & ~F.col("name").eqNullSafe(F.col("menu_name"))
    folded_equal = _space_case_folded(F.col("name")).eqNullSafe(_space_case_folded(F.col("menu_name")))
    out = matched.select(
        "order_key", "pos", "restaurant_key", "product_id", F.col("name").alias("ordered_name"), "menu_name",
        F.col("price").alias("ordered_price"), "menu_price", F.col("valid_from").alias("menu_version_ts"),
        (~on_menu).alias("not_on_menu"), (name_differs & folded_equal).alias("name_case_or_space"),
        (name_differs & ~folded_equal).alias("name_differs"),
        (on_menu & ~F.col("price").eqNullSafe(F.col("menu_price"))).alias("price_differs"))
    return out.where(F.col("not_on_menu") | F.col("name_case_or_space") | F.col("name_differs")
                     | F.col("price_differs"))
