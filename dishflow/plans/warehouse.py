"""Warehouse (snowflake) transforms: dimensions and facts of orders,
products, sales and deliveries. All functions are pure; the jobs in
``dishflow.plans.jobs`` merge their results into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishflow import schemas
from dishflow.functions import json as J
from dishflow.functions.money import to_money
from dishflow.functions.time import parse_ts_text, trunc_second
from dishflow.operators.ids import number_rows
from dishflow.operators.latest import latest_per_key
from dishflow.plans.joins import lookup
from dishflow.plans.staging import latest_objects, readable_objects


def _open_end():
    return F.lit(schemas.OPEN_END).cast("timestamp_ntz")


# ------------------------------------------------------------------ users, restaurants
def dm_users(users: DataFrame) -> DataFrame:
    """User dimension from staged users (latest version per user, with its ``id``).
    Users lacking a name or login are left out (the contract check reports them)."""
    return (users.where(F.col("name").isNotNull() & F.col("login").isNotNull())
                 .select("id", F.col("_id").alias("user_id"), F.col("name").alias("user_name"),
                         F.col("login").alias("user_login")))


def dm_restaurants(restaurants: DataFrame) -> DataFrame:
    """Restaurant dimension: latest name, active from the version's update time."""
    return (restaurants.where(F.col("name").isNotNull())
                       .select("id", F.col("_id").alias("restaurant_id"),
                               F.col("name").alias("restaurant_name"),
                               F.col("update_ts").alias("active_from"), _open_end().alias("active_to")))


# ------------------------------------------------------------------ orders
def dm_timestamps(orders: DataFrame) -> DataFrame:
    """Calendar parts of every order's placement time, one row per order."""
    d = F.col("date")
    return orders.select("id", F.col("_id").alias("order_key"), d.alias("ts"),
                         F.year(d).alias("year"), F.month(d).alias("month"),
                         F.dayofmonth(d).alias("day"), F.date_format(d, "HH:mm:ss").alias("time"),
                         F.to_date(d).alias("date"))


def known_orders(orders: DataFrame, restaurants: DataFrame, users: DataFrame) -> DataFrame:
    """Orders whose restaurant and user are in their dimensions (all order columns kept).

    Both checks are semi joins: nothing is fetched from the dimensions, and a
    semi join never multiplies rows.
    """
    rest_keys = restaurants.select(F.col("restaurant_id").alias("__rk"))
    user_keys = users.select(F.col("user_id").alias("__uk"))
    o = lookup(orders, rest_keys, F.col("restaurant.id") == F.col("__rk"), "left_semi")
    return lookup(o, user_keys, F.col("user.id") == F.col("__uk"), "left_semi")


def dm_orders(known: DataFrame) -> DataFrame:
    return known.select("id", F.col("_id").alias("order_key"),
                        F.col("final_status").alias("order_status"),
                        F.col("restaurant.id").alias("restaurant_key"),
                        F.col("user.id").alias("user_key"), F.col("date").alias("ts"))


def order_items(orders: DataFrame) -> DataFrame:
    """One row per element of ``order_items`` with its 0-based position.
    Null or empty lists give no rows."""
    exploded = orders.select(F.col("_id").alias("order_key"), F.col("restaurant.id").alias("restaurant_key"),
                             "final_status", "update_ts", F.posexplode("order_items").alias("pos", "item"))
    return exploded.select("order_key", F.col("pos").cast("int").alias("pos"), "restaurant_key",
                           "final_status", F.col("item.id").alias("product_id"),
                           F.col("item.name").alias("name"), F.col("item.price").alias("price"),
                           F.col("item.quantity").alias("quantity"),
                           (F.col("item.price") * F.col("item.quantity")).cast("decimal(38,5)").alias("line_total"),
                           "update_ts")


def product_variants(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Distinct (item id, name, price, restaurant) of orders with a known restaurant,
    with the earliest update time of an order carrying it."""
    rest_keys = restaurants.select(F.col("restaurant_id").alias("__rk"))
    known = lookup(orders, rest_keys, F.col("restaurant.id") == F.col("__rk"), "left_semi")
    items = order_items(known).where(F.col("product_id").isNotNull())
    return (items.groupBy("product_id", "name", "price", "restaurant_key")
                 .agg(F.min("update_ts").alias("active_from")))


def dm_products(variants: DataFrame) -> DataFrame:
    """One product per item id: latest variant, then highest price, greatest name,
    greatest restaurant. ``id`` is added by the caller."""
    pick = latest_per_key(variants, ["product_id"],
                          [F.desc("active_from"), F.desc_nulls_last("price"),
                           F.desc_nulls_last("name"), F.desc_nulls_last("restaurant_key")])
    return pick.select("product_id", F.col("name").alias("product_name"),
                       to_money(F.col("price")).alias("product_price"), "active_from",
                       _open_end().alias("active_to"), "restaurant_key")


# ------------------------------------------------------------------ bonus payments and sales
def bonus_payments(bonus_outbox: DataFrame) -> DataFrame:
    """One row per product payment of each readable bonus transaction."""
    names = ("product_id", "bonus_payment", "bonus_grant")
    payment = ", ".join(f"{n}: string" for n in names)
    ev = bonus_outbox.where(F.col("event_type") == "bonus_transaction").select(F.col("id").alias("event_id"), J.read_object(
        "event_value", f"order_id: string, user_id: string, product_payments: array<struct<{payment}>>").alias("event"))
    ex = ev.select("event_id", "event.order_id", F.col("event.user_id").alias("user_text"), F.posexplode("event.product_payments").alias("pos", "e"))
    return ex.select("event_id", F.col("pos").cast("int").alias("pos"), "order_id",
                     F.when(J.is_integer_text(F.col("user_text")),
                            F.col("user_text").try_cast("bigint")).alias("user_id"), "e.product_id",
                     *[J.to_decimal(F.col("e")[n], schemas.SOURCE_NUMBER).alias(n) for n in names[1:]])


def usable_payments(payments: DataFrame) -> DataFrame:
    """Per (order, product) the payment of the highest event id, then last position."""
    ok = payments.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("bonus_payment").isNotNull() & F.col("bonus_grant").isNotNull())
    return latest_per_key(ok, ["order_id", "product_id"], [F.desc("event_id"), F.desc("pos")])


def fct_product_sales(sale_orders: DataFrame, products: DataFrame | None, payments: DataFrame) -> DataFrame:
    """Sales facts: items of ``sale_orders`` (known, not cancelled) matched to payments.

    A repeated item keeps its last position. The item-payment join is the
    largest join of the warehouse and runs as a shuffle join on
    (order, product). ``products`` holds the products known so far; None when they were
    derived from these very orders, so that each item has its product.
    """
    items = order_items(sale_orders.where(F.col("final_status") != "CANCELLED"))
    items = latest_per_key(items.where(F.col("product_id").isNotNull()), ["order_key", "product_id"],
                           [F.desc("pos")])
    pay = usable_payments(payments).select(F.col("order_id").alias("order_key"), "product_id",
                                           "bonus_payment", "bonus_grant")
    matched = items.join(pay, ["order_key", "product_id"], "inner")
    if products is not None:
        matched = lookup(matched, products.select(F.col("product_id").alias("__pid")),
                         F.col("product_id") == F.col("__pid"), "left_semi")
    return matched.select("order_key", F.col("product_id").alias("product_key"),
                          F.col("quantity").alias("count"), to_money(F.col("price")).alias("price"),
                          to_money(F.col("price") * F.col("quantity")).alias("total_sum"),
                          to_money(F.col("bonus_payment")).alias("bonus_payment"),
                          to_money(F.col("bonus_grant")).alias("bonus_grant"))


# ------------------------------------------------------------------ couriers and deliveries
def delivery_objects(delivery_feed: DataFrame) -> DataFrame:
    """Every delivery response row cast to the declared delivery fields.

    A missing, null or uncastable field is NULL; a body that is not a JSON
    object gives all fields NULL. ``is_valid`` holds when all eight are set.
    The raw text of each field is kept in ``<field>_text`` for the checks.
    """
    texts = J.read_object("body", ", ".join(f"{f}: string" for f in schemas.DELIVERY_FIELDS))
    df = delivery_feed.withColumn("__texts", texts).withColumn("is_object", F.col("__texts").isNotNull())
    t = {f: F.col("__texts")[f] for f in schemas.DELIVERY_FIELDS}
    typed = J.once(F.struct(
        parse_ts_text(t["order_ts"]).alias("order_ts"), J.to_int(t["rate"]).alias("rate"),
        J.to_decimal(t["sum"], schemas.MONEY).alias("sum"), J.to_decimal(t["tip_sum"], schemas.MONEY).alias("tip_sum")))
    df = df.withColumn("__typed", typed).select(
        "fetched_at", "page_offset", "body", "is_object", *[t[f].alias(f"{f}_text") for f in schemas.DELIVERY_FIELDS],
        *[t[f].alias(f) for f in ("delivery_id", "order_id", "courier_id", "address")], "__typed.*")
    valid = F.lit(True)
    for f in schemas.DELIVERY_FIELDS:
        valid = valid & F.col(f).isNotNull()
    return df.withColumn("is_valid", valid)


def latest_deliveries(delivery_feed: DataFrame) -> DataFrame:
    """Per readable delivery_id, its row of the most recent response, typed."""
    readable = readable_objects(delivery_feed, "delivery_id").select("fetched_at", "page_offset", "body", "object_id")
    latest = latest_objects(readable).select("fetched_at", "page_offset", "body")
    return delivery_objects(latest)


def valid_couriers(courier_feed: DataFrame) -> DataFrame:
    """Courier rows whose body has a non-empty string _id and a string name."""
    readable = readable_objects(courier_feed, "_id")
    return (readable.where(J.field_is_string(F.col("v"), "name"))
                    .withColumn("name", J.field_text(F.col("v"), "name")))


def dm_couriers(courier_feed: DataFrame) -> DataFrame:
    """Courier dimension: latest valid name per courier. ``id`` is added by the caller."""
    latest = latest_objects(valid_couriers(courier_feed))
    return latest.select(F.col("object_id").alias("courier_id"), F.col("name").alias("courier_name"))


def resolved_deliveries(latest: DataFrame, couriers: DataFrame, orders: DataFrame,
                        timestamps: DataFrame) -> DataFrame:
    """Valid latest deliveries whose courier, order and order second are known.

    The second is matched with a semi join against the distinct seconds of
    the timestamp dimension, so two orders placed in one second never
    multiply a delivery.
    """
    d = latest.where(F.col("is_valid")).withColumn("ts", trunc_second(F.col("order_ts")))
    d = lookup(d, couriers.select(F.col("courier_id").alias("__ck")),
               F.col("courier_id") == F.col("__ck"), "left_semi")
    d = d.join(orders.select(F.col("order_key").alias("__ok")), F.col("order_id") == F.col("__ok"), "left_semi")
    d = d.join(timestamps.select(F.col("ts").alias("__ts")), F.col("ts") == F.col("__ts"), "left_semi")
    return d.select(F.col("delivery_id").alias("delivery_key"), "address", F.col("order_id").alias("order_key"),
                    F.col("courier_id").alias("courier_key"), "ts", "rate", "sum", "tip_sum")


def dm_deliveries(resolved: DataFrame) -> DataFrame:
    return resolved.select("id", "delivery_key", "address", "order_key", "courier_key", "ts")


def fct_deliveries(resolved: DataFrame) -> DataFrame:
    return resolved.select("id", "delivery_key", "rate", "sum", "tip_sum", "order_key", "courier_key", "ts")


def with_ids(df: DataFrame, key: str, base: int = 1) -> DataFrame:
    """Number ``df`` by ``key`` from ``base`` and put ``id`` first."""
    return number_rows(df, [key], base).select("id", *df.columns)
