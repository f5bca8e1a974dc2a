-- Orders whose amounts differ between the order store, the loyalty database and the courier service.
WITH {warehouse_ctes},
pays AS ({bonus_payments}),
newest AS (SELECT order_id, max(event_id) AS event_id FROM pays GROUP BY order_id),
spent AS (SELECT order_id, CAST(sum(bonus_payment) AS DECIMAL(20,2)) AS s FROM pays JOIN newest USING (order_id, event_id) GROUP BY order_id),
delivered AS (
  SELECT order_id, CAST(sum(CASE WHEN regexp_full_match(sum_t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                                 THEN TRY_CAST(trim(sum_t) AS DECIMAL(28,10)) END) AS DECIMAL(20,2)) AS s
  FROM w_latest_deliveries WHERE order_id IS NOT NULL GROUP BY order_id
),
items AS (SELECT _id, unnest(order_items) AS i FROM lo),
totals AS (SELECT _id, sum(CAST(i.price * i.quantity AS DECIMAL(38,5))) AS s FROM items GROUP BY _id),
amounts AS (
  SELECT lo._id AS order_key, final_status, CAST(cost AS DECIMAL(20,2)) AS order_cost, CAST(coalesce(t.s, 0) AS DECIMAL(20,2)) AS items_sum,
         CAST(cost - payment AS DECIMAL(20,2)) AS points_spent, p.s AS bonus_payment_sum, d.s AS delivery_sum
  FROM lo LEFT JOIN totals t ON t._id = lo._id LEFT JOIN spent p ON p.order_id = lo._id LEFT JOIN delivered d ON d.order_id = lo._id
),
compared AS (
  SELECT *, list_filter([CASE WHEN items_sum <> order_cost THEN 'items' END, CASE WHEN bonus_payment_sum <> points_spent THEN 'points' END,
                         CASE WHEN delivery_sum <> order_cost THEN 'delivery' END], lambda x: x IS NOT NULL) AS mismatches
  FROM amounts
)
SELECT * FROM compared WHERE len(mismatches) > 0
