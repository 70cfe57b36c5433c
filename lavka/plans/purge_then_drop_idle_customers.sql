-- Customers left after purging old cancelled orders and then removing customers without orders.
WITH d AS (SELECT DATE '2025-01-01' AS as_of),
o2 AS (SELECT * FROM shop_order
       WHERE NOT coalesce(status_id = (SELECT id FROM order_status WHERE name = 'Отменен')
                          AND date_order < (SELECT CAST(as_of - INTERVAL 1 YEAR AS TIMESTAMP) FROM d), false))
SELECT * FROM shop_customer WHERE NOT coalesce(id NOT IN (SELECT customer_id FROM o2), false)
