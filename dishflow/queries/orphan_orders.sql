-- Latest orders missing from the order dimension, with the missing references.
WITH {warehouse_ctes}
SELECT _id AS order_key, final_status,
       restaurant.id IS NULL OR restaurant.id NOT IN (SELECT restaurant_id FROM w_restaurants) AS missing_restaurant,
       "user".id IS NULL OR "user".id NOT IN (SELECT user_id FROM w_users) AS missing_user
FROM lo WHERE _id NOT IN (SELECT order_key FROM w_orders)
