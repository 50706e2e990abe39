-- City and country of the address with the highest addr_id whose row_id is the customer.
SELECT c.cust_id, a.city_id, a.city_name, a.cntry_id, a.cntry_name
FROM cust c
LEFT JOIN (
    SELECT row_id, city_id, city_name, cntry_id, cntry_name
    FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY addr_id DESC) AS rn FROM addr)
    WHERE rn = 1
) a ON a.row_id = c.cust_id
