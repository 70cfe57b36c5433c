-- Orders per calendar month and status name, with each status's share of the month.
WITH c AS (
    SELECT CAST(date_trunc('month', o.date_order) AS TIMESTAMP) AS month, s.name AS status, count(*) AS orders_count
    FROM shop_order o JOIN order_status s ON o.status_id = s.id
    GROUP BY 1, 2, s.id
)
SELECT month, status, orders_count, orders_count / sum(orders_count) OVER (PARTITION BY month) AS share
FROM c
ORDER BY month DESC NULLS FIRST, orders_count DESC, status ASC NULLS LAST
