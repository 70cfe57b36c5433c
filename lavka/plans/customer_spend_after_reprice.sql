-- Customer spend after electronics are repriced by 10%: every counted order at the new price.
WITH p AS (SELECT id, CASE WHEN category = 'Электроника' THEN CAST(price * 1.10 AS DECIMAL(12,2)) ELSE price END AS price
           FROM product)
SELECT c.id,
       c.first_name || ' ' || c.last_name AS customer_name,
       CAST(SUM(o.quantity * p.price) AS DOUBLE) AS total_spent
FROM shop_order o
JOIN order_status s ON o.status_id = s.id
JOIN shop_customer c ON o.customer_id = c.id
JOIN p ON o.product_id = p.id
WHERE s.name IN ('Оплачен', 'Доставлен')
GROUP BY c.id, c.first_name, c.last_name
ORDER BY total_spent DESC NULLS FIRST, c.id ASC
