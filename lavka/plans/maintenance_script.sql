-- Rows returned or matched by each step of the maintenance script, at 2025-01-01.
WITH d AS (SELECT DATE '2025-01-01' AS as_of),
recent AS (
    SELECT o.id FROM shop_order o
    JOIN shop_customer c ON o.customer_id = c.id JOIN product p ON o.product_id = p.id
    JOIN order_status s ON o.status_id = s.id
    WHERE o.date_order >= (SELECT CAST(as_of - 7 AS TIMESTAMP) FROM d)),
top AS (SELECT p.id FROM (SELECT product_id FROM shop_order GROUP BY product_id) t JOIN product p ON p.id = t.product_id LIMIT 3),
spend AS (SELECT DISTINCT c.id FROM shop_order o JOIN order_status s ON o.status_id = s.id
          JOIN shop_customer c ON o.customer_id = c.id JOIN product p ON o.product_id = p.id
          WHERE s.name IN ('Оплачен', 'Доставлен')),
monthly AS (SELECT DISTINCT date_trunc('month', o.date_order) AS m, p.category
            FROM shop_order o JOIN product p ON o.product_id = p.id),
p1 AS (SELECT id, CASE WHEN id = 1 THEN quantity - 5 ELSE quantity END AS quantity, category FROM product),
o1 AS (SELECT o.id, o.customer_id, o.date_order,
              CASE WHEN o.status_id = (SELECT id FROM order_status WHERE name = 'Отгружен')
                        AND o.date_order < (SELECT CAST(as_of - 3 AS TIMESTAMP) FROM d)
                   THEN (SELECT id FROM order_status WHERE name = 'Доставлен') ELSE o.status_id END AS status_id
       FROM shop_order o)
SELECT 'recent_orders' AS step, (SELECT count(*) FROM recent) AS n_rows
UNION ALL SELECT 'top_products', (SELECT count(*) FROM top)
UNION ALL SELECT 'customer_spend', (SELECT count(*) FROM spend)
UNION ALL SELECT 'monthly_category_sales', (SELECT count(*) FROM monthly)
UNION ALL SELECT 'low_stock_products', (SELECT count(*) FROM product WHERE quantity < 10)
UNION ALL SELECT 'decrement_stock', (SELECT count(*) FROM product WHERE id = 1)
UNION ALL SELECT 'reprice_category', (SELECT count(*) FROM p1 WHERE category = 'Электроника')
UNION ALL SELECT 'advance_order_status',
    (SELECT count(*) FROM shop_order WHERE status_id = (SELECT id FROM order_status WHERE name = 'Отгружен')
        AND date_order < (SELECT CAST(as_of - 3 AS TIMESTAMP) FROM d))
UNION ALL SELECT 'delete_customers_without_orders',
    (SELECT count(*) FROM shop_customer WHERE coalesce(id NOT IN (SELECT customer_id FROM o1), false))
UNION ALL SELECT 'purge_cancelled_orders',
    (SELECT count(*) FROM o1 WHERE status_id = (SELECT id FROM order_status WHERE name = 'Отменен')
        AND date_order < (SELECT CAST(as_of - INTERVAL 1 YEAR AS TIMESTAMP) FROM d))
