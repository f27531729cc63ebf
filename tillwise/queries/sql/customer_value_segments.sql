WITH shoppers AS (
    SELECT loyalty_id, last_purchase_date, receipts,
           round((anchor_revenue + addon_revenue) * 100) / 100 AS revenue, count(*) OVER () AS n
    FROM {customer_profile}
    WHERE last_purchase_date IS NOT NULL
),
scored AS (
    SELECT * EXCLUDE (n),
           (1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // n)::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY receipts) - 1) // n)::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INT AS revenue_score
    FROM shoppers
)
SELECT *, CASE WHEN least(recency_score, frequency_score, revenue_score) >= 4 THEN 'Champion'
               WHEN recency_score <= 2 THEN IF(revenue_score >= 4, 'At Risk', 'Lapsed')
               WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'Promising'
               ELSE 'Regular' END AS segment
FROM scored
