WITH delays AS (
    SELECT feed, (loaded_at::DATE - ts::DATE)::INT AS days_late, count(*) AS row_count
    FROM (
        SELECT 'receipt_lines' AS feed, ts, loaded_at FROM receipt_lines
        UNION ALL
        SELECT 'restaurant_orders', ts, loaded_at FROM restaurant_orders
    )
    GROUP BY ALL
)
SELECT d.*, sum(t.row_count) FILTER (t.days_late <= d.days_late)
            / sum(t.row_count) FILTER (t.days_late IS NOT NULL) AS share_arrived
FROM delays d JOIN delays t USING (feed)
GROUP BY ALL
