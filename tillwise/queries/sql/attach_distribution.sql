SELECT attached, count(*) AS baskets FROM {silver_transform} GROUP BY ALL
