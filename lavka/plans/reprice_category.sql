-- Prices in exactly 'Электроника' (Electronics) times 1.10, rounded to cents.
SELECT id, description,
       CASE WHEN category = 'Электроника' THEN CAST(price * 1.10 AS DECIMAL(12,2)) ELSE price END AS price,
       quantity, category
FROM product
