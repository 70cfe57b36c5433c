-- Customers by month of their first order and month in which they ordered again.
WITH a AS (
    SELECT DISTINCT customer_id, date_trunc('month', date_order) AS month FROM shop_order
    WHERE date_order IS NOT NULL AND customer_id IN (SELECT id FROM shop_customer)
), f AS (SELECT customer_id, min(month) AS first_month FROM a GROUP BY customer_id),
n AS (SELECT first_month, count(*) AS everyone FROM f GROUP BY first_month)
SELECT first_month, CAST(month AS TIMESTAMP) AS month, count(*) AS customers, count(*) / any_value(everyone) AS share
FROM a JOIN f USING (customer_id) JOIN n USING (first_month)
GROUP BY first_month, month
