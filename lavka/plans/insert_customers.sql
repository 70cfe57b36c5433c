-- Every customer request becomes a customer with ids above the maximum, by (src_seq, arrived_at).
SELECT id, first_name, last_name, phone, email FROM shop_customer
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM shop_customer) + row_number() OVER (ORDER BY src_seq, arrived_at),
       first_name, last_name, phone, email
FROM customer_request
