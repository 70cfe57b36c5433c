-- Products left after removing the requested product ids; orders are not checked.
SELECT * FROM product WHERE id NOT IN (SELECT product_id FROM delete_request WHERE product_id IS NOT NULL)
