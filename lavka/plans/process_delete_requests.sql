-- Outcome per requested id: orders first, then products and customers unless a remaining order uses them.
WITH ro AS (SELECT * FROM shop_order WHERE id NOT IN (SELECT order_id FROM delete_request WHERE order_id IS NOT NULL)),
o AS (SELECT DISTINCT order_id AS id FROM delete_request WHERE order_id IS NOT NULL),
p AS (SELECT DISTINCT product_id AS id FROM delete_request WHERE product_id IS NOT NULL),
c AS (SELECT DISTINCT customer_id AS id FROM delete_request WHERE customer_id IS NOT NULL)
SELECT 'shop_order' AS table_name, id,
       CASE WHEN id IN (SELECT id FROM shop_order) THEN 'deleted' ELSE 'not_found' END AS outcome
FROM o
UNION ALL
SELECT 'product', id,
       CASE WHEN id NOT IN (SELECT id FROM product) THEN 'not_found'
            WHEN id IN (SELECT product_id FROM ro WHERE product_id IS NOT NULL) THEN 'in_use'
            ELSE 'deleted' END
FROM p
UNION ALL
SELECT 'shop_customer', id,
       CASE WHEN id NOT IN (SELECT id FROM shop_customer) THEN 'not_found'
            WHEN id IN (SELECT customer_id FROM ro WHERE customer_id IS NOT NULL) THEN 'in_use'
            ELSE 'deleted' END
FROM c
