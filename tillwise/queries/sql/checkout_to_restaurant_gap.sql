WITH gaps AS (
    SELECT round(date_diff('second', checkout, ts) / 60) AS gap
    FROM (SELECT DISTINCT receipt_id, loyalty_id, date FROM {_anchors})
    JOIN (SELECT receipt_id, min(ts) AS checkout FROM receipt_lines GROUP BY ALL) USING (receipt_id)
    JOIN {_orders} USING (loyalty_id, date)
)
SELECT time_bucket, count(*) AS num_orders,
       round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct_of_orders
FROM gaps
ASOF JOIN (
    VALUES ('-inf'::DOUBLE, 'Before Shopping'), (0, '0-30 min'), (31, '31-60 min'),
           (61, '61-120 min'), (121, '121-180 min'), (181, 'Over 180 min')
) buckets(first_minute, time_bucket) ON gap >= first_minute
GROUP BY time_bucket
