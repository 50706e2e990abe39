-- Short code of the billing account's subtype for every product.
SELECT p.prod_id, cat.shrt_code AS product_category
FROM prod p
LEFT JOIN (SELECT cust_acct_id, acct_sub_tp_id FROM cust_acct WHERE acct_tp_id = 224) ba ON ba.cust_acct_id = p.bill_acct_id
LEFT JOIN (SELECT DISTINCT code_id, shrt_code FROM gnl_code WHERE ent_code_name = 'CUST_ACCT_SUB_TP') cat ON cat.code_id = ba.acct_sub_tp_id
