WITH examples AS (
    SELECT date >= '2026-01-27' AS is_recent, t.*
    FROM {restaurant_training_set} t JOIN {_first_anchors} USING (receipt_id)
    WHERE date IS NOT NULL
),
ranked AS (
    SELECT feature, value, is_recent,
           count(*) FILTER (NOT is_recent) OVER (PARTITION BY feature ORDER BY value) AS up_to,
           count(*) FILTER (NOT is_recent) OVER (PARTITION BY feature, value) AS tied,
           count(value) FILTER (NOT is_recent) OVER (PARTITION BY feature) AS known
    FROM examples UNPIVOT INCLUDE NULLS (
        value FOR feature IN (COLUMNS(* EXCLUDE (is_recent, receipt_id, visited_restaurant)))
    )
),
bands AS (
    SELECT feature,
           IF(feature IN ('basket_value', 'home_distance_km') AND value IS NOT NULL,
              least(floor(10 * (up_to - tied / 2) / greatest(known, 1)), 9), value) AS band,
           count(*) FILTER (NOT is_recent) AS earlier, count(*) FILTER (is_recent) AS recent
    FROM ranked
    GROUP BY feature, band
),
shares AS (
    SELECT *, (2 * earlier + 1) / sum(2 * earlier + 1) OVER (PARTITION BY feature) AS p,
           (2 * recent + 1) / sum(2 * recent + 1) OVER (PARTITION BY feature) AS q
    FROM bands
)
SELECT feature, sum(earlier)::BIGINT AS earlier_receipts, sum(recent)::BIGINT AS recent_receipts,
       sum(IF(band IS NULL, earlier, 0)) / nullif(earlier_receipts, 0) AS earlier_missing_rate,
       sum(IF(band IS NULL, recent, 0)) / nullif(recent_receipts, 0) AS recent_missing_rate,
       IF(least(earlier_receipts, recent_receipts) > 0, sum((q - p) * ln(q / p)), NULL)
           AS stability_index,
       CASE WHEN stability_index >= 0.25 THEN 'Shifted' WHEN stability_index >= 0.1 THEN 'Watch'
            WHEN stability_index >= 0 THEN 'Stable' END AS verdict
FROM shares
GROUP BY feature
