-- Rows each step of the catalogue batch inserted, matched or removed, on the state it saw.
WITH p1 AS (
    SELECT id, description, price, quantity, category FROM product
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM product) + row_number() OVER (ORDER BY src_seq, arrived_at),
           description, price, quantity, category
    FROM product_request
),
u AS (SELECT DISTINCT product_id, price, quantity, changed_at FROM product_update),
l AS (SELECT product_id, max(changed_at) AS m FROM u GROUP BY product_id),
c AS (SELECT u.product_id, any_value(u.price) AS price, any_value(u.quantity) AS quantity
      FROM u JOIN l ON u.product_id = l.product_id AND u.changed_at = l.m GROUP BY u.product_id),
p2 AS (SELECT p.id, p.description,
              CASE WHEN c.product_id IS NOT NULL THEN c.price ELSE p.price END AS price,
              CASE WHEN c.product_id IS NOT NULL THEN c.quantity ELSE p.quantity END AS quantity,
              p.category
       FROM p1 p LEFT JOIN c ON p.id = c.product_id),
t AS (SELECT product_id, SUM(amount) AS taken FROM stock_take WHERE amount IS NOT NULL GROUP BY product_id),
p3 AS (SELECT p.id, p.description, p.price,
              CAST(CASE WHEN t.product_id IS NOT NULL THEN p.quantity - t.taken ELSE p.quantity END AS INTEGER) AS quantity,
              p.category
       FROM p2 p LEFT JOIN t ON p.id = t.product_id),
p4 AS (SELECT id, description,
              CASE WHEN category = 'Электроника' THEN CAST(price * 1.10 AS DECIMAL(12,2)) ELSE price END AS price,
              quantity, category
       FROM p3),
p5 AS (SELECT * FROM p4 WHERE id NOT IN (SELECT product_id FROM delete_request WHERE product_id IS NOT NULL))
SELECT 'insert_products' AS step, (SELECT count(*) FROM product_request) AS n_rows
UNION ALL SELECT 'update_products', (SELECT count(*) FROM p1 WHERE id IN (SELECT product_id FROM c))
UNION ALL SELECT 'decrement_stock', (SELECT count(*) FROM p2 WHERE id IN (SELECT product_id FROM t))
UNION ALL SELECT 'reprice_category', (SELECT count(*) FROM p3 WHERE category = 'Электроника')
UNION ALL SELECT 'delete_products', (SELECT count(*) FROM p4 WHERE id IN (SELECT product_id FROM delete_request))
