-- The three products with the most units ordered, any status.
SELECT p.id, p.description, CAST(t.total AS BIGINT) AS total_ordered
FROM (SELECT product_id, SUM(quantity) AS total FROM shop_order GROUP BY product_id) t
JOIN product p ON p.id = t.product_id
ORDER BY total_ordered DESC NULLS FIRST, p.id ASC
LIMIT 3
