-- Rows changed by the nightly upkeep: advance shipped, drop idle customers, purge cancelled.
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
SELECT 'shop_order' AS table_name, id, 'status_advanced' AS action
FROM shop_order
WHERE status_id = (SELECT id FROM order_status WHERE name = 'Отгружен')
  AND date_order < (SELECT CAST(as_of - 3 AS TIMESTAMP) FROM d)
UNION ALL
SELECT 'shop_customer', id, 'deleted' FROM shop_customer WHERE id NOT IN (SELECT id FROM c1)
UNION ALL
SELECT 'shop_order', id, 'deleted' FROM o1 WHERE id NOT IN (SELECT id FROM o2)
