-- Stock minus the summed non-NULL amounts of every stock-take row; no floor.
WITH t AS (SELECT product_id, SUM(amount) AS taken FROM stock_take WHERE amount IS NOT NULL GROUP BY product_id)
SELECT p.id, p.description, p.price,
       CAST(CASE WHEN t.product_id IS NOT NULL THEN p.quantity - t.taken ELSE p.quantity END AS INTEGER) AS quantity,
       p.category
FROM product p LEFT JOIN t ON p.id = t.product_id
