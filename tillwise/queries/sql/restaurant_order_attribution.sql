SELECT order_id, o.ts, o.loyalty_id, basket_value, receipt_id, a.ts AS anchor_ts
FROM (SELECT *, row_number() OVER () AS copy FROM {_orders}) o
LEFT JOIN (FROM {_anchors} WHERE receipt_id IS NOT NULL) a
    ON a.loyalty_id = o.loyalty_id AND a.date = o.date AND a.ts <= o.ts
QUALIFY row_number() OVER (PARTITION BY copy ORDER BY a.ts DESC, receipt_id) = 1
