SELECT receipt_id, min(ts) AS checkout_ts, min(ts) FILTER (is_anchor) AS anchor_ts,
       count(*) FILTER (is_anchor) > 0 AS has_anchor, count(*) AS line_count,
       count(DISTINCT product_id) AS distinct_products, sum(qty)::BIGINT AS units,
       sum(cents) / 100 AS basket_value,
       coalesce(sum(cents) FILTER (is_anchor), 0) / 100 AS anchor_revenue,
       coalesce(sum(cents) FILTER (is_addon), 0) / 100 AS addon_revenue,
       count(DISTINCT family) AS family_count,
       coalesce(string_agg(DISTINCT family, ';' ORDER BY family), '') AS families
FROM {_lines}
WHERE receipt_id IS NOT NULL
GROUP BY receipt_id
