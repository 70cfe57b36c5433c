-- Every product request becomes a product with ids above the maximum, by (src_seq, arrived_at).
SELECT id, description, price, quantity, category FROM product
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM product) + row_number() OVER (ORDER BY src_seq, arrived_at),
       description, price, quantity, category
FROM product_request
