"""Declared schemas of the raw sources, the staged layer, the warehouse and the marts.

Schemas are never inferred: every table is read and written through one of
these, so a change of source type fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
RATING = T.DecimalType(14, 1)
SOURCE_NUMBER = T.DecimalType(19, 5)
TS = T.TimestampNTZType()

# Validity end of a dimension row that has not been superseded.
OPEN_END = "2099-12-31 00:00:00"

# Text layout of timestamps inside canonical documents and cursor values.
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- sources
RANK_TIERS = _struct(
    ("id", T.LongType()), ("name", T.StringType()),
    ("bonus_percent", SOURCE_NUMBER), ("min_payment_threshold", SOURCE_NUMBER))

LOYALTY_USERS = _struct(("id", T.LongType()), ("order_user_id", T.StringType()))

USER_DOCS = _struct(
    ("_id", T.StringType()), ("name", T.StringType()), ("login", T.StringType()),
    ("registration_ts", TS), ("update_ts", TS))

MENU_ITEM = _struct(("_id", T.StringType()), ("name", T.StringType()),
                    ("price", SOURCE_NUMBER), ("category", T.StringType()))
RESTAURANT_DOCS = _struct(
    ("_id", T.StringType()), ("name", T.StringType()),
    ("menu", T.ArrayType(MENU_ITEM)), ("update_ts", TS))

REF = _struct(("id", T.StringType()))
ORDER_ITEM = _struct(("id", T.StringType()), ("name", T.StringType()),
                     ("price", SOURCE_NUMBER), ("quantity", T.IntegerType()))
STATUS = _struct(("status", T.StringType()), ("dttm", TS))
ORDER_DOCS = _struct(
    ("_id", T.StringType()), ("date", TS), ("update_ts", TS),
    ("final_status", T.StringType()), ("restaurant", REF), ("user", REF),
    ("order_items", T.ArrayType(ORDER_ITEM)), ("cost", SOURCE_NUMBER),
    ("payment", SOURCE_NUMBER), ("statuses", T.ArrayType(STATUS)))

BONUS_OUTBOX = _struct(("id", T.LongType()), ("event_ts", TS),
                       ("event_type", T.StringType()), ("event_value", T.StringType()))

API_FEED = _struct(("fetched_at", TS), ("page_offset", T.IntegerType()), ("body", T.StringType()))

EVENTS = _struct(("event_id", T.LongType()), ("ts", TS), ("user_id", T.LongType()),
                 ("event_type", T.StringType()), ("value", T.DoubleType()), ("props", T.StringType()))

SOURCES = {
    "rank_tiers": RANK_TIERS,
    "loyalty_users": LOYALTY_USERS,
    "user_docs": USER_DOCS,
    "restaurant_docs": RESTAURANT_DOCS,
    "order_docs": ORDER_DOCS,
    "bonus_outbox": BONUS_OUTBOX,
    "courier_feed": API_FEED,
    "delivery_feed": API_FEED,
    "events": EVENTS,
}

# ---------------------------------------------------------------- staging
STG_DOCUMENTS = _struct(("id", T.LongType()), ("object_id", T.StringType()),
                        ("object_value", T.StringType()), ("update_ts", TS))
STG_ORDERS = _struct(("id", T.LongType()), ("object_id", T.StringType()),
                     ("object_value", T.StringType()), ("update_ts", TS), ("load_seq", T.LongType()))
STG_API_OBJECTS = _struct(("id", T.LongType()), ("object_id", T.StringType()),
                          ("object_value", T.StringType()))
CURSORS = _struct(("workflow_key", T.StringType()), ("cursor_value", T.StringType()))

# ---------------------------------------------------------------- warehouse
DM_USERS = _struct(("id", T.LongType()), ("user_id", T.StringType()),
                   ("user_name", T.StringType()), ("user_login", T.StringType()))
DM_RESTAURANTS = _struct(("id", T.LongType()), ("restaurant_id", T.StringType()),
                         ("restaurant_name", T.StringType()), ("active_from", TS), ("active_to", TS))
DM_TIMESTAMPS = _struct(("id", T.LongType()), ("order_key", T.StringType()), ("ts", TS),
                        ("year", T.IntegerType()), ("month", T.IntegerType()), ("day", T.IntegerType()),
                        ("time", T.StringType()), ("date", T.DateType()))
DM_PRODUCTS = _struct(("id", T.LongType()), ("product_id", T.StringType()),
                      ("product_name", T.StringType()), ("product_price", MONEY),
                      ("active_from", TS), ("active_to", TS), ("restaurant_key", T.StringType()))
DM_ORDERS = _struct(("id", T.LongType()), ("order_key", T.StringType()),
                    ("order_status", T.StringType()), ("restaurant_key", T.StringType()),
                    ("user_key", T.StringType()), ("ts", TS))
FCT_PRODUCT_SALES = _struct(("order_key", T.StringType()), ("product_key", T.StringType()),
                            ("count", T.IntegerType()), ("price", MONEY), ("total_sum", MONEY),
                            ("bonus_payment", MONEY), ("bonus_grant", MONEY))
DM_COURIERS = _struct(("id", T.LongType()), ("courier_id", T.StringType()),
                      ("courier_name", T.StringType()))
DM_DELIVERIES = _struct(("id", T.LongType()), ("delivery_key", T.StringType()),
                        ("address", T.StringType()), ("order_key", T.StringType()),
                        ("courier_key", T.StringType()), ("ts", TS))
FCT_DELIVERIES = _struct(("id", T.LongType()), ("delivery_key", T.StringType()),
                         ("rate", T.IntegerType()), ("sum", MONEY), ("tip_sum", MONEY),
                         ("order_key", T.StringType()), ("courier_key", T.StringType()), ("ts", TS))

# ---------------------------------------------------------------- marts
SETTLEMENT_REPORT = _struct(
    ("restaurant_id", T.LongType()), ("restaurant_key", T.StringType()),
    ("restaurant_name", T.StringType()), ("settlement_date", T.DateType()),
    ("orders_count", T.LongType()), ("orders_total_sum", MONEY),
    ("orders_bonus_payment_sum", MONEY), ("orders_bonus_granted_sum", MONEY),
    ("order_processing_fee", MONEY), ("restaurant_reward_sum", MONEY))
COURIER_LEDGER = _struct(
    ("id", T.LongType()), ("courier_key", T.StringType()), ("courier_name", T.StringType()),
    ("settlement_year", T.IntegerType()), ("settlement_month", T.IntegerType()),
    ("orders_count", T.LongType()), ("orders_total_sum", MONEY), ("rate_avg", RATING),
    ("order_processing_fee", MONEY), ("courier_order_sum", MONEY),
    ("courier_tips_sum", MONEY), ("courier_reward_sum", MONEY))

# Delivery object as declared by the courier service.
DELIVERY_FIELDS = ("delivery_id", "order_id", "courier_id", "order_ts", "address", "rate", "sum", "tip_sum")
