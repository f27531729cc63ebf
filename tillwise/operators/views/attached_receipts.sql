-- The receipts with an add-on inside the window that opens at their first anchor.
--
-- Time is cut into slots as long as the window. Any window covers the end of one slot and the
-- start of the next, so it holds an add-on exactly if it holds one of these slots' first or last.
-- Anchors are entered in both, so each slot can tell by itself, and those without one drop out.
-- A receipt of any length thus shrinks to a few rows per day before it is brought together.
WITH slots AS (
    SELECT receipt_id,
           min(second) FILTER (WHERE is_anchor) AS opens,
           min(second) FILTER (WHERE is_addon) AS first_addon,
           max(second) FILTER (WHERE is_addon) AS last_addon
    FROM {lines}
    LATERAL VIEW explode(IF(is_anchor, array(0, 1), array(0))) AS ahead
    WHERE receipt_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY receipt_id, second DIV ({window_seconds} + 1) + ahead
    HAVING opens IS NOT NULL
)
SELECT receipt_id
FROM slots
GROUP BY receipt_id
HAVING min(opens) = min(opens) FILTER (
    WHERE first_addon - opens BETWEEN 0 AND {window_seconds}
       OR last_addon - opens BETWEEN 0 AND {window_seconds}
)
