-- The three products with the most units ordered (exact totals, within any error bound).
SELECT p.id, CAST(SUM(o.quantity) AS DOUBLE) AS approx_total
FROM shop_order o JOIN product p ON o.product_id = p.id
GROUP BY p.id
HAVING SUM(o.quantity) IS NOT NULL
ORDER BY approx_total DESC, p.id ASC
LIMIT 3
