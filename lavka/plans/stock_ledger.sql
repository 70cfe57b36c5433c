-- Units ordered, units taken and closing stock per product and day with an order, stock take or overwrite.
WITH t AS (SELECT DISTINCT * FROM stock_take WHERE taken_at IS NOT NULL),
c AS (
    SELECT product_id, changed_at, min(quantity) AS quantity
    FROM (SELECT DISTINCT * FROM product_update)
    GROUP BY product_id, changed_at HAVING count(*) = 1
), d AS (
    SELECT product_id, CAST(date_order AS DATE) AS day FROM shop_order
    UNION SELECT product_id, CAST(taken_at AS DATE) FROM t
    UNION SELECT product_id, CAST(changed_at AS DATE) FROM product_update
), s AS (  -- the last overwrite up to the end of each day
    SELECT d.product_id, d.day, p.quantity AS start, c.changed_at, c.quantity
    FROM d JOIN product p ON p.id = d.product_id
    ASOF LEFT JOIN c ON c.product_id = d.product_id AND CAST(d.day + 1 AS TIMESTAMP) > c.changed_at
    WHERE d.day IS NOT NULL
), o AS (
    SELECT product_id, CAST(date_order AS DATE) AS day, sum(quantity) AS units FROM shop_order GROUP BY ALL
), g AS (
    SELECT s.product_id, s.day,
           sum(t.amount) FILTER (CAST(t.taken_at AS DATE) = s.day) AS taken,
           sum(t.amount) FILTER (s.changed_at IS NULL OR t.taken_at >= s.changed_at) AS since
    FROM s LEFT JOIN t ON t.product_id = s.product_id AND t.taken_at < s.day + 1
    GROUP BY ALL
)
SELECT s.product_id, s.day, CAST(coalesce(o.units, 0) AS BIGINT) AS units_ordered, CAST(coalesce(g.taken, 0) AS BIGINT) AS units_taken,
       CAST(CASE WHEN s.changed_at IS NULL THEN s.start ELSE s.quantity END - coalesce(g.since, 0) AS BIGINT) AS closing_stock
FROM s JOIN g USING (product_id, day) LEFT JOIN o USING (product_id, day)
