SELECT *, ts::DATE AS date, try_cast(round(basket_value * 100) AS BIGINT) AS cents
FROM restaurant_orders
