-- Every order with the store types.
SELECT id, product_id, customer_id, date_order, quantity, status_id FROM shop_order
