-- The catalogue with the most frequent spelling of each category.
WITH k AS (
    SELECT category, lower(trim(regexp_replace(category, '[ \t\r\n]+', ' ', 'g'))) AS same, count(*) AS n
    FROM product WHERE category IS NOT NULL GROUP BY category
), b AS (SELECT same, category AS best FROM k QUALIFY row_number() OVER (PARTITION BY same ORDER BY n DESC, category) = 1)
SELECT p.id, p.description, p.price, p.quantity, b.best AS category
FROM product p LEFT JOIN k ON k.category = p.category LEFT JOIN b ON b.same = k.same
