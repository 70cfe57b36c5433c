-- The five newest orders whose customer, product and status resolve; NULL dates first.
SELECT o.id, o.date_order, c.first_name, c.last_name, p.description, o.quantity, s.name AS status
FROM shop_order o
JOIN shop_customer c ON o.customer_id = c.id
JOIN product p ON o.product_id = p.id
JOIN order_status s ON o.status_id = s.id
ORDER BY o.date_order DESC NULLS FIRST, o.id DESC
LIMIT 5
