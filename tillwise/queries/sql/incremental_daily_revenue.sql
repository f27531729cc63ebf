SELECT date, count(*) AS line_count, coalesce(sum(cents), 0) / 100 AS revenue,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(cents) FILTER (late), 0) / 100 AS late_revenue, max(loaded_at) AS last_loaded_at
FROM (SELECT *, loaded_at > ts + INTERVAL 24 HOURS AS late FROM {_lines})
WHERE ts IS NOT NULL
GROUP BY date
