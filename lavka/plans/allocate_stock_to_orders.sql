-- Waiting orders (New, Paid) of each product, oldest first, and whether the stock covers them.
WITH q AS (
    SELECT o.id, o.product_id, coalesce(o.quantity, 0) AS units, p.quantity AS stock,
           coalesce(sum(coalesce(o.quantity, 0)) OVER (
               PARTITION BY o.product_id ORDER BY o.date_order ASC NULLS LAST, o.id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS units_before
    FROM shop_order o JOIN product p ON p.id = o.product_id
    WHERE o.status_id IN (SELECT id FROM order_status WHERE name IN ('Новый', 'Оплачен'))
)
SELECT id, product_id, CAST(units_before AS BIGINT) AS units_before, coalesce(units_before + units <= stock, false) AS covered FROM q
