-- Faults present after the requested deletions and absent before them (full audits compared).
WITH o2 AS (SELECT * FROM shop_order WHERE id NOT IN (SELECT order_id FROM delete_request WHERE order_id IS NOT NULL)),
p2 AS (SELECT * FROM product WHERE id NOT IN (SELECT product_id FROM delete_request WHERE product_id IS NOT NULL)),
c2 AS (SELECT * FROM shop_customer WHERE id NOT IN (SELECT customer_id FROM delete_request WHERE customer_id IS NOT NULL)),
before AS (
    SELECT 'shop_order' AS table_name, 'dangling_product' AS rule, o.id FROM shop_order o
    WHERE o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.id = o.product_id)
    UNION ALL SELECT 'shop_order', 'dangling_customer', o.id FROM shop_order o
    WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customer c WHERE c.id = o.customer_id)
    UNION ALL SELECT 'shop_order', 'dangling_status', o.id FROM shop_order o
    WHERE o.status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_status s WHERE s.id = o.status_id)
    UNION ALL SELECT 'shop_order', 'null_id', id FROM shop_order WHERE id IS NULL
    UNION ALL SELECT 'product', 'null_id', id FROM product WHERE id IS NULL
    UNION ALL SELECT 'shop_customer', 'null_id', id FROM shop_customer WHERE id IS NULL
    UNION ALL SELECT 'shop_order', 'duplicate_id', id FROM shop_order WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'product', 'duplicate_id', id FROM product WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'shop_customer', 'duplicate_id', id FROM shop_customer WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
),
after AS (
    SELECT 'shop_order' AS table_name, 'dangling_product' AS rule, o.id FROM o2 o
    WHERE o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p2 p WHERE p.id = o.product_id)
    UNION ALL SELECT 'shop_order', 'dangling_customer', o.id FROM o2 o
    WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c2 c WHERE c.id = o.customer_id)
    UNION ALL SELECT 'shop_order', 'dangling_status', o.id FROM o2 o
    WHERE o.status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_status s WHERE s.id = o.status_id)
    UNION ALL SELECT 'shop_order', 'null_id', id FROM o2 WHERE id IS NULL
    UNION ALL SELECT 'product', 'null_id', id FROM p2 WHERE id IS NULL
    UNION ALL SELECT 'shop_customer', 'null_id', id FROM c2 WHERE id IS NULL
    UNION ALL SELECT 'shop_order', 'duplicate_id', id FROM o2 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'product', 'duplicate_id', id FROM p2 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'shop_customer', 'duplicate_id', id FROM c2 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
)
SELECT * FROM after
EXCEPT
SELECT * FROM before
