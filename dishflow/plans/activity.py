"""How time passes in orders and deliveries: couriers' working periods and orders' stays in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishflow.functions import json as J
from dishflow.functions.time import parse_ts_text
from dishflow.operators.latest import latest_version
from dishflow.plans.staging import latest_objects, readable_objects


def open_periods(spans: DataFrame, key: str, opened: str, closed: str) -> DataFrame:
    """Unbroken periods in which some span of a key is open: ``key, started_at, ended_at, spans, most_open``.

    Spans last from ``opened`` up to, but not including, ``closed``, which must be later. One that opens
    as the last open one ends continues the period.

    Starts and ends are added up per moment and then run through in order, day by day: what is open at the
    start of each day comes from sums per day, so no task sorts all spans of a busy key.
    """
    change = F.explode(F.array(F.struct(F.col(opened).alias("at"), F.lit(1).alias("by")), F.struct(F.col(closed).alias("at"), F.lit(-1).alias("by"))))
    moments = spans.select(key, change.alias("c")).groupBy(key, "c.at").agg(
        F.sum("c.by").alias("by"), F.sum(F.greatest("c.by", F.lit(0))).alias("starts")).withColumn("day", F.to_date("at"))
    day = [key, "day"]
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*day).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    before = moments.groupBy(*day).agg(F.sum("by").alias("by")).select(*day, F.coalesce(F.sum("by").over(earlier), F.lit(0)).alias("before"))
    moments = moments.join(before, day).withColumn("open", F.col("before") + F.sum("by").over(so_far))
    moments = moments.withColumn("start", F.when(F.col("open") == F.col("by"), F.col("at")))
    last = moments.groupBy(*day).agg(F.max("start").alias("start")).select(*day, F.max("start").over(earlier).alias("carried"))
    return moments.join(last, day).withColumn("started_at", F.coalesce(F.max("start").over(so_far), "carried")).groupBy(key, "started_at").agg(
        F.max("at").alias("ended_at"), F.sum("starts").alias("spans"), F.max("open").alias("most_open"))


def courier_work_periods(delivery_feed: DataFrame) -> DataFrame:
    """Each courier's unbroken working periods, with the deliveries in them and the most open at once.

    Deliveries without a courier or without two readable times in order are left out; couriers count as the
    deliveries name them, known or not.
    """
    held = latest_objects(readable_objects(delivery_feed, "delivery_id"))
    times = {c: parse_ts_text(J.field_text(F.col("v"), c)).alias(c) for c in ("order_ts", "delivery_ts")}
    courier = F.when(J.field_is_string(F.col("v"), "courier_id"), J.field_text(F.col("v"), "courier_id"))
    spans = held.select(courier.alias("courier_key"), *times.values()).where("courier_key != '' and delivery_ts > order_ts")
    return open_periods(spans, "courier_key", "order_ts", "delivery_ts").withColumnRenamed("spans", "deliveries")


def order_stage_times(order_docs: DataFrame) -> DataFrame:
    """How long the orders of each restaurant and month stayed in each status.

    A stay lasts from one entry of an order's history to the next, in whole seconds; entries at the same time keep
    their order, those without a status or a time are skipped, and the last status has no stay. The median and the
    90th percentile are stays that occurred.
    """
    numbered = F.transform("statuses", lambda s, i: F.struct(s["dttm"].alias("at"), i.alias("i"), s["status"].alias("status")))
    history = F.array_sort(F.filter(numbered, lambda s: s["at"].isNotNull() & s["status"].isNotNull()))
    orders = latest_version(order_docs).select(
        F.col("restaurant.id").alias("restaurant_key"), F.year("date").alias("placed_year"), F.month("date").alias("placed_month"), history.alias("history"))
    # An order counts once per status, at its first stay there.
    stay = F.transform(F.slice("history", 1, F.greatest(F.size("history") - 1, F.lit(0))), lambda s, i: F.struct(
        s["status"].alias("status"), s["at"].alias("since"), F.get("history", i + 1)["at"].alias("until"),
        (F.array_position(F.col("history")["status"], s["status"]) == i + 1).alias("first")))
    group = ["restaurant_key", "placed_year", "placed_month", "status"]
    stays = orders.select(*group[:3], F.explode(stay).alias("stay")).select(
        *group[:3], "stay.status", "stay.first", F.expr("timestampdiff(SECOND, stay.since, stay.until)").alias("seconds"))
    return stays.groupBy(*group).agg(
        F.count_if("first").alias("orders"), F.count("*").alias("stays"), F.avg("seconds").alias("mean_seconds"),
        *[F.expr(f"percentile_disc({share}) within group (order by seconds)").cast("long").alias(name)
          for name, share in (("median_seconds", 0.5), ("p90_seconds", 0.9))])
