-- Daily attach rate per anchor family. Each date and card of a receipt's anchor lines counts
-- once under every anchor family of that receipt.
WITH daily AS (
    SELECT family AS anchor_family,
           date,
           sum(cards) AS anchor_receipts,
           sum(IF(attached AND family IS NOT NULL AND date IS NOT NULL, cards, 0))
               AS attached_receipts
    FROM {purchases}
    GROUP BY family, date
)
SELECT *, attached_receipts / anchor_receipts AS attach_rate FROM daily
