WITH deliveries AS (
    SELECT receipt_id, loaded_at, list_sort(list(line)) AS lines, sum(cents) AS cents
    FROM (
        SELECT *, (store_id, ts, loyalty_id, product_id, qty)::VARCHAR AS line,
               round(price * 100)::BIGINT * qty AS cents
        FROM receipt_lines LEFT JOIN products USING (product_id)
    )
    GROUP BY receipt_id, loaded_at
)
SELECT receipt_id, d.loaded_at, min(earlier.loaded_at) AS first_loaded_at,
       len(lines) AS repeated_lines, coalesce(d.cents, 0) / 100 AS repeated_revenue
FROM deliveries d JOIN deliveries earlier USING (receipt_id, lines)
WHERE earlier.loaded_at < d.loaded_at
GROUP BY ALL
