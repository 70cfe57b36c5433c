-- Customer spend after order intake, price updates, requested deletions and the deliveries of 2025-01-01.
WITH r AS (SELECT DISTINCT * FROM order_request),
g AS (SELECT src_seq, count(*) AS n, any_value(product_id) AS product_id, any_value(customer_id) AS customer_id,
             any_value(quantity) AS quantity, any_value(status_id) AS status_id, any_value(arrived_at) AS arrived_at
      FROM r GROUP BY src_seq),
a AS (SELECT *, (SELECT coalesce(max(id), 0) FROM shop_order) + row_number() OVER (ORDER BY src_seq) AS id
      FROM g
      WHERE n = 1 AND (product_id IS NULL OR product_id IN (SELECT id FROM product))
        AND (customer_id IS NULL OR customer_id IN (SELECT id FROM shop_customer))
        AND (status_id IS NULL OR status_id IN (SELECT id FROM order_status))),
o AS (SELECT id, product_id, customer_id, date_order, quantity, status_id FROM shop_order
      UNION ALL SELECT id, product_id, customer_id, arrived_at, quantity, status_id FROM a),
k AS (SELECT product_id, customer_id, quantity,
             CASE WHEN s.name = 'Отгружен' AND date_order < TIMESTAMP '2024-12-29 00:00:00' THEN 'Доставлен' ELSE s.name END AS status
      FROM o JOIN order_status s ON o.status_id = s.id
      WHERE o.id NOT IN (SELECT order_id FROM delete_request WHERE order_id IS NOT NULL)),
u AS (SELECT DISTINCT product_id, price, quantity, changed_at FROM product_update),
l AS (SELECT product_id, count(*) AS n, any_value(price) AS price
      FROM u WHERE (product_id, changed_at) IN (SELECT product_id, max(changed_at) FROM u GROUP BY product_id) GROUP BY product_id),
p AS (SELECT p.id, CASE WHEN l.n = 1 THEN l.price ELSE p.price END AS price FROM product p LEFT JOIN l ON l.product_id = p.id)
SELECT c.id, c.first_name || ' ' || c.last_name AS customer_name, CAST(sum(k.quantity * p.price) AS DOUBLE) AS total_spent
FROM k JOIN p ON k.product_id = p.id JOIN shop_customer c ON k.customer_id = c.id
WHERE k.status IN ('Оплачен', 'Доставлен')
GROUP BY c.id, c.first_name, c.last_name
