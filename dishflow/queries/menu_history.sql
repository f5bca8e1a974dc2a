-- Periods in which successive versions of a restaurant list a dish unchanged.
WITH versions AS (
  SELECT *, row_number() OVER w AS version, lead(update_ts) OVER w AS next_ts
  FROM (SELECT _id, update_ts, any_value(menu) AS menu FROM restaurant_docs GROUP BY ALL) WINDOW w AS (PARTITION BY _id ORDER BY update_ts)),
listed AS (
  SELECT _id, update_ts, version, next_ts, unnest(menu) AS dish, generate_subscripts(menu, 1) AS pos FROM versions),
dishes AS (
  SELECT * FROM listed WHERE dish._id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY _id, version, dish._id ORDER BY pos DESC) = 1),
marked AS (
  SELECT *, CASE WHEN lag(version) OVER w = version - 1 AND lag(dish.name) OVER w IS NOT DISTINCT FROM dish.name
                  AND lag(dish.price) OVER w IS NOT DISTINCT FROM dish.price AND lag(dish.category) OVER w IS NOT DISTINCT FROM dish.category
            THEN 0 ELSE 1 END AS starts FROM dishes WINDOW w AS (PARTITION BY _id, dish._id ORDER BY version)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY _id, dish._id ORDER BY version) AS period FROM marked)
SELECT _id, dish._id, any_value(dish.name), any_value(dish.price), any_value(dish.category), min(update_ts),
       coalesce(arg_max(coalesce(next_ts, TIMESTAMP '2099-12-31 00:00:00'), version), TIMESTAMP '2099-12-31 00:00:00')
FROM numbered GROUP BY _id, dish._id, period
