-- The five latest orders once accepted requests are orders dated at their arrival.
WITH r AS (SELECT DISTINCT * FROM order_request),
g AS (SELECT src_seq, count(*) AS n, any_value(product_id) AS product_id, any_value(customer_id) AS customer_id,
             any_value(quantity) AS quantity, any_value(status_id) AS status_id, any_value(arrived_at) AS arrived_at
      FROM r GROUP BY src_seq),
o AS (SELECT src_seq, product_id, customer_id, quantity, status_id, arrived_at,
             CASE WHEN n > 1 THEN 'conflict'
                  WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product) THEN 'unknown_product'
                  WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customer) THEN 'unknown_customer'
                  WHEN status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM order_status) THEN 'unknown_status'
                  ELSE 'accepted' END AS outcome
      FROM g),
a AS (SELECT *, (SELECT coalesce(max(id), 0) FROM shop_order) + row_number() OVER (ORDER BY src_seq) AS order_id
      FROM o WHERE outcome = 'accepted'),
orders AS (SELECT id, product_id, customer_id, date_order, quantity, status_id FROM shop_order
           UNION ALL
           SELECT order_id, product_id, customer_id, arrived_at, quantity, status_id FROM a)
SELECT o.id, o.date_order, c.first_name, c.last_name, p.description, o.quantity, s.name AS status
FROM orders o
JOIN shop_customer c ON o.customer_id = c.id
JOIN product p ON o.product_id = p.id
JOIN order_status s ON o.status_id = s.id
ORDER BY o.date_order DESC NULLS FIRST, o.id DESC
LIMIT 5
