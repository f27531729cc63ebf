SELECT hour(ts)::INT AS hour_of_day, count(*) AS num_orders,
       round(sum(cents) / count(cents)) / 100 AS avg_order_value
FROM {_orders}
GROUP BY ALL
