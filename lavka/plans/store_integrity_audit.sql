-- Key and reference faults of the store as it stands.
SELECT 'shop_order' AS table_name, 'dangling_product' AS rule, o.id
FROM shop_order o WHERE o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.id = o.product_id)
UNION ALL
SELECT 'shop_order', 'dangling_customer', o.id
FROM shop_order o WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customer c WHERE c.id = o.customer_id)
UNION ALL
SELECT 'shop_order', 'dangling_status', o.id
FROM shop_order o WHERE o.status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_status s WHERE s.id = o.status_id)
UNION ALL SELECT 'shop_order', 'null_id', id FROM shop_order WHERE id IS NULL
UNION ALL SELECT 'product', 'null_id', id FROM product WHERE id IS NULL
UNION ALL SELECT 'shop_customer', 'null_id', id FROM shop_customer WHERE id IS NULL
UNION ALL SELECT 'order_status', 'null_id', id FROM order_status WHERE id IS NULL
UNION ALL SELECT 'shop_order', 'duplicate_id', id FROM shop_order WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'product', 'duplicate_id', id FROM product WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'shop_customer', 'duplicate_id', id FROM shop_customer WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'order_status', 'duplicate_id', id FROM order_status WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
