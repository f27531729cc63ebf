-- The rows of anchor_purchases where the baskets are stored, so that the lines only have to name
-- the families. The struct makes null a card like any other.
SELECT family, date, cards, attached
FROM (
    SELECT receipt_id, date,
           count(DISTINCT struct(loyalty_id)) AS cards,
           max(attached) = 1 AS attached
    FROM {baskets}
    GROUP BY receipt_id, date
)
JOIN (SELECT DISTINCT receipt_id, family FROM {lines} WHERE is_anchor) USING (receipt_id)
