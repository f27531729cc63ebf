WITH days AS (
    SELECT loyalty_id, date, count(*) AS lines, any_value(household_size) AS household,
           isodow(date) >= 6 AS weekend, hour(min(ts)) >= 14 AS afternoon,
           count(*) FILTER (is_anchor) = 0 AS is_control, count(ate) > 0 AS converted
    FROM {_lines}
    LEFT JOIN loyalty_members USING (loyalty_id)
    LEFT JOIN (SELECT DISTINCT loyalty_id, date, 1 AS ate FROM {_orders}) USING (loyalty_id, date)
    WHERE loyalty_id IS NOT NULL AND date IS NOT NULL
    GROUP BY loyalty_id, date
),
cases AS (
    SELECT family AS anchor_family, converted::INT AS meal,
           (SELECT avg(c.converted::INT) FROM days c
            WHERE c.is_control AND c.lines = d.lines
              AND c.household IS NOT DISTINCT FROM d.household
              AND c.weekend = d.weekend AND c.afternoon = d.afternoon) AS expected
    FROM days d
    JOIN (SELECT DISTINCT loyalty_id, date, family FROM {_anchors}) USING (loyalty_id, date)
)
SELECT anchor_family, count(*) AS customer_days, avg(meal) AS conversion_rate,
       (SELECT avg(converted::INT) FROM days WHERE is_control) AS control_rate,
       count(expected) AS matched_days, avg(meal) FILTER (expected IS NOT NULL) AS matched_rate,
       avg(expected) AS expected_rate, matched_rate / nullif(expected_rate, 0) AS lift
FROM cases
GROUP BY anchor_family
