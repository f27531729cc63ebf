SELECT IF(loyalty_id IN (SELECT loyalty_id FROM {_anchors}), 'Anchor Customer', 'Non-Anchor')
           AS customer_type,
       count(*) AS num_orders, round(sum(cents) / count(cents)) / 100 AS avg_order_value,
       sum(cents) / 100 AS total_revenue
FROM {_orders}
GROUP BY 1
