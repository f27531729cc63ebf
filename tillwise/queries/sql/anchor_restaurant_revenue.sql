SELECT sum(cents) / 100 AS total_restaurant_revenue, count(DISTINCT order_id) AS total_orders,
       round(sum(cents) / count(cents)) / 100 AS avg_order_value
FROM {silver_transform} JOIN {_orders} USING (loyalty_id, date)
