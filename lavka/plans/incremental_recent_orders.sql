-- Orders since midnight seven days before 2025-01-01.
WITH d AS (SELECT DATE '2025-01-01' AS as_of)
SELECT o.id AS order_id,
       c.first_name || ' ' || c.last_name AS customer_name,
       p.description AS product_name,
       o.quantity,
       o.date_order,
       s.name AS status
FROM shop_order o
JOIN shop_customer c ON o.customer_id = c.id
JOIN product p ON o.product_id = p.id
JOIN order_status s ON o.status_id = s.id
WHERE o.date_order >= (SELECT CAST(as_of - 7 AS TIMESTAMP) FROM d)
ORDER BY o.date_order DESC, o.id DESC
