-- Orders added, changed and removed per month by intake, requested deletions, and upkeep for 2025-01-01.
WITH r AS (SELECT DISTINCT * FROM order_request),
g AS (SELECT src_seq, count(*) AS n, any_value(product_id) AS product_id, any_value(customer_id) AS customer_id,
             any_value(status_id) AS status_id, any_value(arrived_at) AS arrived_at
      FROM r GROUP BY src_seq),
a AS (SELECT *, (SELECT coalesce(max(id), 0) FROM shop_order) + row_number() OVER (ORDER BY src_seq) AS id
      FROM g
      WHERE n = 1 AND (product_id IS NULL OR product_id IN (SELECT id FROM product))
        AND (customer_id IS NULL OR customer_id IN (SELECT id FROM shop_customer))
        AND (status_id IS NULL OR status_id IN (SELECT id FROM order_status))),
o AS (SELECT id, date_order, status_id, true AS old FROM shop_order
      UNION ALL SELECT id, arrived_at, status_id, false FROM a),
s AS (SELECT *, CASE WHEN status_id = (SELECT id FROM order_status WHERE name = 'Отгружен')
                          AND date_order < TIMESTAMP '2024-12-29 00:00:00'
                     THEN (SELECT id FROM order_status WHERE name = 'Доставлен') ELSE status_id END AS new_status
      FROM o),
k AS (SELECT *, id NOT IN (SELECT order_id FROM delete_request WHERE order_id IS NOT NULL)
                AND NOT coalesce(new_status = (SELECT id FROM order_status WHERE name = 'Отменен')
                                 AND date_order < TIMESTAMP '2024-01-01 00:00:00', false) AS kept
      FROM s)
SELECT CAST(date_trunc('month', date_order) AS TIMESTAMP) AS month,
       count(*) FILTER (NOT old AND kept) AS added,
       count(*) FILTER (old AND kept AND new_status IS DISTINCT FROM status_id) AS changed,
       count(*) FILTER (old AND NOT kept) AS removed
FROM k GROUP BY 1
HAVING count(*) FILTER ((NOT old AND kept) OR (old AND NOT kept) OR (old AND new_status IS DISTINCT FROM status_id)) > 0
