WITH holders AS (
    SELECT *, count(*) OVER (PARTITION BY family, is_anchor) AS receipts
    FROM (SELECT DISTINCT receipt_id, family, is_anchor FROM {_lines} WHERE is_anchor OR is_addon)
    WHERE receipt_id IS NOT NULL AND family IS NOT NULL
)
SELECT a.family AS anchor_family, b.family AS addon_family, count(*) AS addon_receipts,
       a.receipts AS anchor_count, round(1000 * count(*) / a.receipts) / 10 AS attach_rate_pct,
       round(1000 * b.receipts / n) / 10 AS baseline_rate_pct,
       round(100 * count(*) * n / (a.receipts * b.receipts)) / 100 AS lift
FROM holders a JOIN holders b USING (receipt_id),
     (SELECT count(DISTINCT receipt_id) AS n FROM receipt_lines)
WHERE a.is_anchor AND NOT b.is_anchor
GROUP BY a.family, b.family, a.receipts, b.receipts, n
