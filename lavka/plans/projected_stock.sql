-- Products whose stock minus units in New, Paid or Shipped orders is below ten, lowest first.
WITH u AS (
    SELECT o.product_id, sum(o.quantity) AS open_units
    FROM shop_order o
    WHERE o.status_id IN (SELECT id FROM order_status WHERE name IN ('Новый', 'Оплачен', 'Отгружен'))
    GROUP BY o.product_id
)
SELECT p.id, p.description, p.quantity, CAST(coalesce(u.open_units, 0) AS BIGINT) AS open_units,
       p.quantity - coalesce(u.open_units, 0) AS projected_quantity
FROM product p LEFT JOIN u ON p.id = u.product_id
WHERE p.quantity - coalesce(u.open_units, 0) < 10
ORDER BY projected_quantity ASC, p.id ASC
