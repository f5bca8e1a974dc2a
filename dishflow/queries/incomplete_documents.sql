-- Latest user and restaurant documents that lack a required field, with the orders naming them.
WITH users AS (SELECT DISTINCT _id, name, login, update_ts FROM user_docs QUALIFY rank() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
restaurants AS (SELECT DISTINCT _id, name, update_ts FROM restaurant_docs QUALIFY rank() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
latest AS (SELECT DISTINCT _id, restaurant.id AS restaurant_id, "user".id AS user_id FROM order_docs
           QUALIFY rank() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT 'users', _id, 'missing:' || field, update_ts, (SELECT count(*) FROM latest WHERE user_id = u._id)
FROM (SELECT *, unnest([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN login IS NULL THEN 'login' END]) AS field FROM users) u WHERE field IS NOT NULL
UNION ALL
SELECT 'restaurants', _id, 'missing:name', update_ts, (SELECT count(*) FROM latest WHERE restaurant_id = r._id) FROM restaurants r WHERE name IS NULL
