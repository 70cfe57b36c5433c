-- One new product per distinct src_seq, ids above the maximum in src_seq order.
WITH r AS (SELECT DISTINCT src_seq, description, price, quantity, category FROM product_request)
SELECT src_seq, (SELECT coalesce(max(id), 0) FROM product) + row_number() OVER (ORDER BY src_seq) AS id,
       description, price, quantity, category
FROM r
