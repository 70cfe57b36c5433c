-- Outcome and new order id per src_seq of the order feed (copies once, conflicts and dangling quarantined).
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
      FROM o WHERE outcome = 'accepted')
SELECT o.src_seq, o.outcome, a.order_id FROM o LEFT JOIN a ON o.src_seq = a.src_seq
