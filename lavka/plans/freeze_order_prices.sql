-- The price in force at each order's date: the latest unambiguous change up to then, else the catalogue price.
WITH c AS (
    SELECT product_id, changed_at, min(price) AS price
    FROM (SELECT DISTINCT * FROM product_update)
    GROUP BY product_id, changed_at HAVING count(*) = 1
), priced AS (
    SELECT o.id, o.quantity,
           CASE WHEN o.date_order IS NULL OR p.id IS NULL THEN NULL WHEN c.changed_at IS NULL THEN p.price ELSE c.price END AS unit_price
    FROM shop_order o
    LEFT JOIN product p ON p.id = o.product_id
    ASOF LEFT JOIN c ON c.product_id = o.product_id AND o.date_order >= c.changed_at
)
SELECT id, unit_price, CAST(quantity * unit_price AS DECIMAL(23, 2)) AS amount FROM priced
