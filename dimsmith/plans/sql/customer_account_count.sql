-- Accounts per customer, NULL when it has none.
SELECT c.cust_id, a.n AS cust_acct_count
FROM cust c
LEFT JOIN (SELECT cust_id, CAST(count(*) AS BIGINT) AS n FROM cust_acct GROUP BY cust_id) a ON a.cust_id = c.cust_id
