-- Products with stock strictly below ten, lowest first.
SELECT id, description, quantity, category
FROM product
WHERE quantity < 10
ORDER BY quantity ASC, id ASC
