"""Values over time, rebuilt from events and document versions as closed periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishflow import schemas
from dishflow.functions import json as J
from dishflow.operators.latest import latest_per_key

DIGITS = r"^\d+$"


def _open_end():
    return F.lit(schemas.OPEN_END).cast("timestamp_ntz")


def rank_history(bonus_outbox: DataFrame, rank_tiers: DataFrame) -> DataFrame:
    """Each loyalty account's tier over time, one row per unbroken period in a tier.

    Events count in the order in which they happened, not in which they arrived; of
    several at one instant the one inserted last counts. Payloads without an account and
    a tier number are ignored. A tier missing from ``rank_tiers`` has no name or percent.
    """
    events = bonus_outbox.where(F.col("event_type") == "user_rank").withColumn("v", J.parse("event_value"))
    number = {c: J.field_text(F.col("v"), c) for c in ("user_id", "rank_id")}
    events = events.where(J.is_object(F.col("v"))).select(
        "id", "event_ts", *[F.when(t.rlike(DIGITS), t.try_cast("bigint")).alias(c) for c, t in number.items()])
    events = latest_per_key(events.where("user_id is not null and rank_id is not null"), ["user_id", "event_ts"], [F.desc("id")])
    of_account = Window.partitionBy("user_id").orderBy("event_ts")
    changes = events.withColumn("before", F.lag("rank_id").over(of_account)).where(~F.col("rank_id").eqNullSafe(F.col("before")))
    periods = changes.withColumn("active_to", F.coalesce(F.lead("event_ts").over(of_account), _open_end()))
    tiers = rank_tiers.select(F.col("id").alias("rank_id"), F.col("name").alias("rank_name"), "bonus_percent")
    return periods.join(tiers, "rank_id", "left").select(
        F.col("user_id").alias("account_id"), "rank_id", "rank_name", "bonus_percent", F.col("event_ts").alias("active_from"), "active_to")


def menu_history(restaurant_docs: DataFrame) -> DataFrame:
    """Every dish's name, price and category over time, one row per period in which
    successive versions of the restaurant list it unchanged.

    A dish that is missing from a version ends its period there and starts a new one when it
    returns. Of a dish listed twice in one menu the last place counts.
    """
    versions = restaurant_docs.dropDuplicates(["_id", "update_ts"])
    by_time = Window.partitionBy("_id").orderBy("update_ts")
    times = versions.select("_id", "update_ts").withColumns(
        {"version": F.row_number().over(by_time), "next_ts": F.lead("update_ts").over(by_time)})
    dishes = versions.select("_id", "update_ts", F.posexplode("menu").alias("pos", "dish")).where("dish._id is not null").select(
        "_id", "update_ts", "pos", F.col("dish._id").alias("product_id"), F.col("dish.name").alias("product_name"), "dish.price", "dish.category")
    dishes = latest_per_key(dishes, ["_id", "update_ts", "product_id"], [F.desc("pos")]).join(times, ["_id", "update_ts"])
    of_dish = Window.partitionBy("_id", "product_id").orderBy("version")
    values = F.struct("product_name", "price", "category")
    goes_on = (F.lag("version").over(of_dish) == F.col("version") - 1) & F.lag(values).over(of_dish).eqNullSafe(values)
    dishes = dishes.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    periods = dishes.withColumn("period", F.sum("starts").over(of_dish)).groupBy(
        "_id", "product_id", "period", "product_name", "price", "category").agg(
        F.min("update_ts").alias("active_from"), F.max_by("next_ts", "version").alias("active_to"))
    return periods.select(F.col("_id").alias("restaurant_key"), "product_id", "product_name", "price", "category", "active_from",
                          F.coalesce("active_to", _open_end()).alias("active_to"))
