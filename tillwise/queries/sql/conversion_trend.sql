SELECT date, round(1000 * restaurant_customers / anchor_customers) / 10 AS conversion_rate_pct,
       anchor_customers, restaurant_customers, restaurant_value AS total_restaurant_revenue
FROM {gold_restaurant_conversion}
