-- Every order, as read back from the written snapshot.
SELECT id, product_id, customer_id, date_order, quantity, status_id FROM shop_order
