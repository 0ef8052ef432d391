SELECT * FROM custsales
WHERE cust_id IN (SELECT cust_id FROM customer_contact WHERE promotion_response = 1)
