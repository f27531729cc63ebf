SELECT basket_type, count(*) AS num_baskets,
       round(sum(cents) / count(cents)) / 100 AS avg_basket_value,
       round(10 * sum(items) / count(*)) / 10 AS avg_item_count
FROM (
    SELECT IF(count(receipt_id) FILTER (is_anchor) > 0, 'Anchor', 'Non-Anchor') AS basket_type,
           sum(cents) AS cents, count(DISTINCT product_id) AS items
    FROM {_lines}
    GROUP BY receipt_id
)
GROUP BY ALL
