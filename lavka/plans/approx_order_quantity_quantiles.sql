-- Per raw category, the smallest quantity whose running count reaches 50%, 90% and 99% of the group.
WITH h AS (SELECT p.category, o.quantity, count(*) AS n
           FROM shop_order o JOIN product p ON o.product_id = p.id
           WHERE o.quantity IS NOT NULL GROUP BY 1, 2),
r AS (SELECT category, quantity,
             sum(n) OVER (PARTITION BY category ORDER BY quantity ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(n) OVER (PARTITION BY category) AS c
      FROM h)
SELECT category,
       CAST(min(CASE WHEN cum >= 0.5 * c THEN quantity END) AS INTEGER) AS p50,
       CAST(min(CASE WHEN cum >= 0.9 * c THEN quantity END) AS INTEGER) AS p90,
       CAST(min(CASE WHEN cum >= 0.99 * c THEN quantity END) AS INTEGER) AS p99
FROM r GROUP BY category
