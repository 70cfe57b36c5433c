-- Customers left after removing the requested customer ids; orders are not checked.
SELECT * FROM shop_customer WHERE id NOT IN (SELECT customer_id FROM delete_request WHERE customer_id IS NOT NULL)
