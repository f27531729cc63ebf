SELECT * FROM (
    SELECT receipt_id, ts, date, family AS anchor_family, loyalty_id
    FROM {_anchors}
    WHERE receipt_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY receipt_id ORDER BY ts NULLS LAST, family NULLS LAST, loyalty_id NULLS LAST
    ) = 1
) JOIN loyalty_members USING (loyalty_id)
