"""Data-quality checks over whole tables. Each returns the violations as rows
instead of rejecting a batch, so bad rows are reported and the rest loads.

Rules for one row are built as an array of rule names and exploded once,
so a check is a single pass over its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishflow import schemas
from dishflow.functions import json as J
from dishflow.functions.time import micros_text, trunc_second
from dishflow.plans import warehouse as W
from dishflow.plans.joins import lookup
from dishflow.plans.staging import readable_objects


def _explode_rules(df: DataFrame, rules: list[tuple[str, Column]], keep: list[str | Column]) -> DataFrame:
    """One row per (input row, broken rule).

    The fixed-size array is exploded and empty slots dropped afterwards: a
    ``filter`` inside the generator would make the optimizer infer a
    non-empty-array predicate and push it, with every rule, below the parse.
    """
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return df.select(*keep, F.explode(arr).alias("rule")).where(F.col("rule").isNotNull())


# ------------------------------------------------------------------ deliveries
def delivery_rules(typed: DataFrame) -> list[tuple[str, Column]]:
    """Rules of the delivery contract, in reporting order, over ``delivery_objects`` rows."""
    obj = F.col("is_object")
    rules = [("malformed_json", ~obj)]
    for f in schemas.DELIVERY_FIELDS:
        rules.append((f"missing:{f}", obj & F.col(f"{f}_text").isNull()))
    for f in ("order_ts", "rate", "sum", "tip_sum"):
        rules.append((f"bad_type:{f}", obj & F.col(f"{f}_text").isNotNull() & F.col(f).isNull()))
    return rules


def check_delivery_contract(delivery_feed: DataFrame) -> DataFrame:
    typed = W.delivery_objects(delivery_feed)
    typed = typed.withColumn("delivery_id", F.col("delivery_id_text"))
    return _explode_rules(typed, delivery_rules(typed), ["fetched_at", "body", "delivery_id"])


def quarantine_delivery_feed(delivery_feed: DataFrame) -> DataFrame:
    """Every row, 'valid' or 'quarantined' with the first broken rule."""
    typed = W.delivery_objects(delivery_feed)
    reason = F.lit(None).cast("string")
    for name, cond in reversed(delivery_rules(typed)):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    out = typed.select("fetched_at", "page_offset", "body", reason.alias("reason"))
    return out.select("fetched_at", "page_offset", "body",
                      F.when(F.col("reason").isNull(), "valid").otherwise("quarantined").alias("status"), "reason")


def conform_deliveries(delivery_feed: DataFrame) -> DataFrame:
    """Every delivery response row cast to the declared delivery schema."""
    typed = W.delivery_objects(delivery_feed)
    return typed.select("fetched_at", "body", "delivery_id", "order_id", "courier_id", "address", "order_ts",
                        "rate", "sum", "tip_sum", "is_valid")


# ------------------------------------------------------------------ couriers
def check_courier_contract(courier_feed: DataFrame) -> DataFrame:
    df = courier_feed.withColumn("v", J.parse("body"))
    v = F.col("v")
    df = df.withColumn("is_object", J.is_object(v)).withColumn("courier_id", F.when(F.col("is_object"), J.field_text(v, "_id")))
    obj = F.col("is_object")
    rules = [("malformed_json", ~obj),
             ("missing:_id", obj & (F.col("courier_id").isNull() | (F.col("courier_id") == ""))),
             ("missing:name", obj & J.field(v, "name").isNull())]
    return _explode_rules(df, rules, ["fetched_at", "page_offset", "body", "courier_id"])


# ------------------------------------------------------------------ bonus events
def check_bonus_event_contract(bonus_outbox: DataFrame) -> DataFrame:
    ev = bonus_outbox.where(F.col("event_type") == "bonus_transaction").withColumn("v", J.parse("event_value"))
    v = F.col("v")
    ev = ev.withColumn("is_object", J.is_object(v)).withColumn("pp", F.when(F.col("is_object"), J.field_array(v, "product_payments")))
    obj, pp = F.col("is_object"), F.col("pp")

    def bad_number(e, name):
        return ~J.is_numeric_text(J.field_text(e, name))

    rules = [("malformed_json", ~obj),
             ("missing:order_id", obj & J.field(v, "order_id").isNull()),
             ("missing:product_payments", obj & pp.isNull()),
             ("missing:product_id", obj & F.coalesce(F.exists(pp, lambda e: J.field(e, "product_id").isNull()), F.lit(False))),
             ("bad_type:bonus_payment", obj & F.coalesce(F.exists(pp, lambda e: bad_number(e, "bonus_payment")), F.lit(False))),
             ("bad_type:bonus_grant", obj & F.coalesce(F.exists(pp, lambda e: bad_number(e, "bonus_grant")), F.lit(False)))]
    return _explode_rules(ev, rules, ["id"])


# ------------------------------------------------------------------ order documents
def check_order_doc_contract(order_docs: DataFrame) -> DataFrame:
    docs = order_docs.dropDuplicates(["_id", "update_ts"])
    items = F.col("order_items")
    ids = F.filter(F.transform(items, lambda i: i["id"]), lambda x: x.isNotNull())
    rules = [("missing:restaurant", F.col("restaurant").isNull() | F.col("restaurant.id").isNull()),
             ("missing:user", F.col("user").isNull() | F.col("user.id").isNull()),
             ("empty_items", items.isNull() | (F.size(items) == 0)),
             ("bad_quantity", F.coalesce(F.exists(items, lambda i: i.isNull() | i["quantity"].isNull()
                                                  | (i["quantity"] <= 0)), F.lit(False))),
             ("bad_price", F.coalesce(F.exists(items, lambda i: i.isNull() | i["price"].isNull()
                                               | (i["price"] < 0)), F.lit(False))),
             ("duplicate_item", F.coalesce(F.size(F.array_distinct(ids)) < F.size(ids), F.lit(False)))]
    out = _explode_rules(docs, rules, [F.col("_id").alias("object_id"), "update_ts"])
    return out


# ------------------------------------------------------------------ ranges
LEDGER_RANGE_RULES = (
    ("settlement_year", "settlement_year >= 2022 AND settlement_year < 2500"),
    ("settlement_month", "settlement_month BETWEEN 1 AND 12"),
    ("rate_avg", "rate_avg BETWEEN 1 AND 5"),
    ("orders_count", "orders_count > 0"),
    ("orders_total_sum", "orders_total_sum > 0"),
    ("order_processing_fee", "order_processing_fee > 0"),
    ("courier_order_sum", "courier_order_sum > 0"),
    ("courier_tips_sum", "courier_tips_sum > 0"),
    ("courier_reward_sum", "courier_reward_sum > 0"),
)


def ledger_range_violations(ledger: DataFrame) -> DataFrame:
    """Rows breaking each declared range rule of the ledger, counted in one pass.
    A NULL value passes, as it passes a CHECK constraint."""
    counts = ledger.agg(*[F.count_if(F.coalesce(~F.expr(rule), F.lit(False))).alias(name)
                          for name, rule in LEDGER_RANGE_RULES]).first()
    spark = ledger.sparkSession
    return spark.createDataFrame([(name, int(counts[name])) for name, _ in LEDGER_RANGE_RULES],
                                 "rule string, violations bigint")


def check_ledger_ranges(ledger: DataFrame) -> DataFrame:
    """Lazy form of ``ledger_range_violations``: one row per rule."""
    agg = ledger.agg(*[F.count_if(F.coalesce(~F.expr(rule), F.lit(False))).alias(name)
                       for name, rule in LEDGER_RANGE_RULES])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in LEDGER_RANGE_RULES)
    return agg.selectExpr(f"stack({len(LEDGER_RANGE_RULES)}, {stack}) AS (rule, violations)").select(
        "rule", F.col("violations").cast("long").alias("violations"))


def check_rank_ranges(rank_tiers: DataFrame) -> DataFrame:
    pct = rank_tiers.where(F.col("bonus_percent") < 0).select("id", F.lit("bonus_percent").alias("rule"),
                                                               F.col("bonus_percent").alias("value"))
    thr = rank_tiers.where(F.col("min_payment_threshold") < 0).select(
        "id", F.lit("min_payment_threshold").alias("rule"), F.col("min_payment_threshold").alias("value"))
    return pct.unionByName(thr)


# ------------------------------------------------------------------ uniqueness
def _repeated(df: DataFrame, check: str, key: Column) -> DataFrame:
    return (df.withColumn("__key", key).groupBy("__key").agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1)
              .select(F.lit(check).alias("check_name"), F.col("__key").alias("key_value"),
                      F.col("occurrences").cast("long").alias("occurrences")))


def check_unique_keys(src) -> DataFrame:
    """Keys repeated where the sources must keep them unique."""
    parts = [_repeated(src.loyalty_users.dropDuplicates(), "loyalty_user_per_user", F.col("order_user_id"))]
    for check, feed, field in (("courier_per_response", src.courier_feed, "_id"),
                               ("delivery_per_response", src.delivery_feed, "delivery_id")):
        readable = readable_objects(feed, field).select("fetched_at", "page_offset", "body", "object_id").dropDuplicates()
        parts.append(_repeated(readable, check, F.concat_ws("|", micros_text("fetched_at"), F.col("object_id"))))
    for check, docs in (("order_version", src.order_docs), ("user_version", src.user_docs),
                        ("restaurant_version", src.restaurant_docs)):
        parts.append(_repeated(docs.dropDuplicates(), check,
                               F.concat_ws("|", F.col("_id"), micros_text("update_ts"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ references
def check_delivery_references(latest: DataFrame, couriers: DataFrame, orders: DataFrame,
                              timestamps: DataFrame) -> DataFrame:
    """Valid latest deliveries pointing at an unknown courier, order or order second."""
    d = latest.where(F.col("is_valid")).withColumn("ts", trunc_second("order_ts"))
    d = lookup(d, couriers.select(F.col("courier_id"), F.lit(True).alias("__c")), ["courier_id"], "left")
    d = d.join(orders.select(F.col("order_key").alias("order_id"), F.lit(True).alias("__o")), ["order_id"], "left")
    d = d.join(timestamps.select("ts").distinct().withColumn("__t", F.lit(True)), ["ts"], "left")
    rules = [("courier", F.col("__c").isNull()), ("order", F.col("__o").isNull()), ("timestamp", F.col("__t").isNull())]
    out = _explode_rules(d, rules, ["delivery_id"])
    return out.withColumnRenamed("rule", "missing")


def orphan_orders(orders: DataFrame, restaurants: DataFrame, users: DataFrame, dm_orders: DataFrame) -> DataFrame:
    """Latest order versions held back from the order dimension, with the reasons."""
    o = orders.select(F.col("_id").alias("order_key"), "final_status",
                      F.col("restaurant.id").alias("restaurant_id"), F.col("user.id").alias("user_id"))
    o = o.join(dm_orders.select("order_key"), "order_key", "left_anti")
    o = lookup(o, restaurants.select("restaurant_id", F.lit(True).alias("__r")), ["restaurant_id"], "left")
    o = o.join(users.select("user_id", F.lit(True).alias("__u")), ["user_id"], "left")
    return (o.select("order_key", "final_status", F.col("__r").isNull().alias("missing_restaurant"),
                     F.col("__u").isNull().alias("missing_user"))
             .where(F.col("missing_restaurant") | F.col("missing_user")))


def incomplete_documents(users: DataFrame, restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per latest user or restaurant document and required field that it lacks,
    with the number of orders that name it. These are the documents that the user and
    restaurant dimensions leave out."""
    parts = []
    for source, docs, fields, reference in (("users", users, ("name", "login"), "user.id"), ("restaurants", restaurants, ("name",), "restaurant.id")):
        rules = F.array(*[F.when(F.col(f).isNull(), F.lit(f"missing:{f}")) for f in fields])
        lacking = docs.select(F.lit(source).alias("source"), F.col("_id").alias("object_id"), F.explode(rules).alias("rule"), "update_ts")
        named = orders.groupBy(F.col(reference).alias("object_id")).agg(F.count("*").alias("orders"))
        parts.append(lacking.where("rule is not null").join(named, "object_id", "left").select(
            "source", "object_id", "rule", "update_ts", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))
    return parts[0].unionByName(parts[1])
