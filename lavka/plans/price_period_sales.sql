-- Orders and units of each product in every period in which its price stayed the same.
WITH c AS (
    SELECT product_id, changed_at AS valid_from, min(price) AS price
    FROM (SELECT DISTINCT * FROM product_update)
    WHERE changed_at IS NOT NULL AND product_id IN (SELECT id FROM product)
    GROUP BY product_id, changed_at HAVING count(*) = 1
), e AS (
    SELECT id AS product_id, CAST(NULL AS TIMESTAMP) AS valid_from, price FROM product UNION ALL SELECT * FROM c
), s AS (
    SELECT *, lag(price) OVER w AS before, row_number() OVER w AS k
    FROM e WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
), p AS (
    SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to, price
    FROM s WHERE k = 1 OR price IS DISTINCT FROM before
)
SELECT p.product_id, valid_from, valid_to, price, count(o.id) AS orders, CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS units
FROM p LEFT JOIN shop_order o ON o.product_id = p.product_id AND o.date_order >= coalesce(valid_from, TIMESTAMP '0001-01-01')
                             AND o.date_order < coalesce(valid_to, TIMESTAMP '9999-12-31')
GROUP BY p.product_id, valid_from, valid_to, price
