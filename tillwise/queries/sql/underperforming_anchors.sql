SELECT DISTINCT anchor_family, round(own, 1)::DOUBLE AS attach_rate_pct,
       round(overall, 1)::DOUBLE AS avg_attach_rate_pct,
       IF(own < overall, 'Below Average', 'Above Average') AS performance
FROM (
    SELECT anchor_family,
           (100 * avg(attach_rate) OVER (PARTITION BY anchor_family))::DECIMAL(13, 10) AS own,
           (100 * avg(attach_rate) OVER ())::DECIMAL(13, 10) AS overall
    FROM {gold_attach_metrics}
)
