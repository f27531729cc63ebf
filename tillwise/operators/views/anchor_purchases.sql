-- Each anchor family of a receipt with each date of its anchor lines, their distinct cards on that
-- date, and whether the receipt attached. A struct makes null a value like any other.
--
-- Cards are only counted, so the catalog and the calendar bound a receipt of any length.
WITH days AS (
    SELECT receipt_id, date,
           count(DISTINCT struct(loyalty_id)) AS cards,
           collect_set(struct(family)) AS families
    FROM {lines}
    WHERE is_anchor AND receipt_id IS NOT NULL
    GROUP BY receipt_id, date
),
receipts AS (
    SELECT receipt_id, date, cards,
           collect_list(families) OVER (PARTITION BY receipt_id) AS families
    FROM days
)
SELECT inline(array_distinct(flatten(families))), date, cards,
       hit.receipt_id IS NOT NULL AS attached
FROM receipts
LEFT JOIN {attached} AS hit USING (receipt_id)
