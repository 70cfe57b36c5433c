-- Orders left after removing the requested order ids.
SELECT * FROM shop_order WHERE id NOT IN (SELECT order_id FROM delete_request WHERE order_id IS NOT NULL)
