SELECT *, ts::DATE AS date, epoch(date_trunc('second', ts))::BIGINT AS sec,
       size_class = 'LARGE' AS is_anchor, size_class = 'SMALL' AS is_addon,
       family IN ('DECOR', 'KITCHENWARE', 'LAMPS') AS is_impulse,
       round(price * 100)::BIGINT * qty AS cents
FROM receipt_lines JOIN products USING (product_id)
