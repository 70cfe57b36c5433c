-- One new customer per distinct src_seq, ids above the maximum in src_seq order.
WITH r AS (SELECT DISTINCT src_seq, first_name, last_name, phone, email FROM customer_request)
SELECT src_seq, (SELECT coalesce(max(id), 0) FROM shop_customer) + row_number() OVER (ORDER BY src_seq) AS id,
       first_name, last_name, phone, email
FROM r
