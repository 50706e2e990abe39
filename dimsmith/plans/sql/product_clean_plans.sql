-- Live products on plan offers, with the plan priority decoded from the status.
SELECT prod_id, prod_ofr_id, bill_acct_id, trans_prod_id, st_id, cdate, udate, name, etl_date,
       frst_actv_date, prod_actv_date, edate,
       CAST(CASE st_id WHEN 10606 THEN 1 WHEN 10603 THEN 2 WHEN 10607 THEN 3 WHEN 10602 THEN 4 END AS INTEGER) AS decoded_st_id
FROM prod
WHERE st_id IS NOT NULL AND st_id NOT IN (10600, 10601, 10604, 10605)
  AND prod_ofr_id IN (SELECT prod_ofr_id FROM prod_ofr WHERE is_quote_tmplt = 1)
