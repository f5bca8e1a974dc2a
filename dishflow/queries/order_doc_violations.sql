-- Broken rules of every distinct order document version.
WITH d AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id, update_ts ORDER BY update_ts) = 1
),
r AS (
  SELECT _id AS object_id, update_ts, unnest([
    CASE WHEN restaurant IS NULL OR restaurant.id IS NULL THEN 'missing:restaurant' END,
    CASE WHEN "user" IS NULL OR "user".id IS NULL THEN 'missing:user' END,
    CASE WHEN order_items IS NULL OR len(order_items) = 0 THEN 'empty_items' END,
    CASE WHEN list_bool_or(list_transform(order_items, lambda i: i IS NULL OR i.quantity IS NULL OR i.quantity <= 0))
         THEN 'bad_quantity' END,
    CASE WHEN list_bool_or(list_transform(order_items, lambda i: i IS NULL OR i.price IS NULL OR i.price < 0))
         THEN 'bad_price' END,
    CASE WHEN len(list_distinct(list_filter(list_transform(order_items, lambda i: i.id), lambda x: x IS NOT NULL)))
              < len(list_filter(list_transform(order_items, lambda i: i.id), lambda x: x IS NOT NULL))
         THEN 'duplicate_item' END
  ]) AS rule
  FROM d
)
SELECT object_id, update_ts, rule FROM r WHERE rule IS NOT NULL
