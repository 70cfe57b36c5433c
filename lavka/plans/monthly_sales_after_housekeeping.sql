-- Monthly category sales over the orders left by the nightly upkeep.
WITH d AS (SELECT DATE '2025-01-01' AS as_of),
o1 AS (SELECT o.id, o.product_id, o.customer_id, o.date_order, o.quantity,
              CASE WHEN o.status_id = (SELECT id FROM order_status WHERE name = 'Отгружен')
                        AND o.date_order < (SELECT CAST(as_of - 3 AS TIMESTAMP) FROM d)
                   THEN (SELECT id FROM order_status WHERE name = 'Доставлен') ELSE o.status_id END AS status_id
       FROM shop_order o),
c1 AS (SELECT * FROM shop_customer WHERE NOT coalesce(id NOT IN (SELECT customer_id FROM o1), false)),
o2 AS (SELECT * FROM o1
       WHERE NOT coalesce(status_id = (SELECT id FROM order_status WHERE name = 'Отменен')
                          AND date_order < (SELECT CAST(as_of - INTERVAL 1 YEAR AS TIMESTAMP) FROM d), false))
SELECT CAST(date_trunc('month', o.date_order) AS TIMESTAMP) AS month,
       p.category,
       COUNT(*) AS orders_count,
       CAST(SUM(o.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(o.quantity * p.price) AS DOUBLE) AS total_revenue
FROM o2 o
JOIN product p ON o.product_id = p.id
GROUP BY 1, 2
ORDER BY month DESC NULLS FIRST, total_revenue DESC NULLS FIRST, category ASC NULLS LAST
