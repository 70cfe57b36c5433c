-- The five newest orders as bar-separated lines, fields padded (never cut) to 3, 19, 15, 20, 8.
WITH latest AS (
    SELECT o.id, o.date_order, c.first_name, c.last_name, p.description, o.quantity, s.name AS status
    FROM shop_order o
    JOIN shop_customer c ON o.customer_id = c.id
    JOIN product p ON o.product_id = p.id
    JOIN order_status s ON o.status_id = s.id
    ORDER BY o.date_order DESC NULLS FIRST, o.id DESC
    LIMIT 5
), fields AS (
    SELECT id, date_order,
           CAST(id AS VARCHAR) AS f1,
           coalesce(strftime(date_order, '%Y-%m-%d %H:%M:%S'), 'null') AS f2,
           coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null') AS f3,
           coalesce(description, 'null') AS f4,
           CAST(coalesce(quantity, 0) AS VARCHAR) AS f5,
           coalesce(status, 'null') AS f6
    FROM latest
)
SELECT id,
       f1 || repeat(' ', greatest(0, 3 - length(f1))) || ' | ' ||
       f2 || repeat(' ', greatest(0, 19 - length(f2))) || ' | ' ||
       f3 || repeat(' ', greatest(0, 15 - length(f3))) || ' | ' ||
       f4 || repeat(' ', greatest(0, 20 - length(f4))) || ' | ' ||
       f5 || repeat(' ', greatest(0, 8 - length(f5))) || ' | ' || f6 AS line
FROM fields
ORDER BY date_order DESC NULLS FIRST, id DESC
