-- Rows removed by deleting the requested orders, products and customers; nothing cascades.
SELECT 'shop_order' AS table_name, id FROM shop_order WHERE id IN (SELECT order_id FROM delete_request)
UNION ALL
SELECT 'product', id FROM product WHERE id IN (SELECT product_id FROM delete_request)
UNION ALL
SELECT 'shop_customer', id FROM shop_customer WHERE id IN (SELECT customer_id FROM delete_request)
