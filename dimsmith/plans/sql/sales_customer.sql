SELECT i.cust_ord_item_id, i.cust_id, c.party_role_id, c.party_id, c.cust_tp_id
FROM cust_ord_item i LEFT JOIN cust c ON c.cust_id = i.cust_id
