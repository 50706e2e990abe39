WITH live AS (SELECT * FROM prod WHERE st_id IS NOT NULL AND st_id NOT IN (10600, 10601, 10604, 10605)),
addon_offers AS (SELECT prod_ofr_id FROM prod_ofr WHERE prod_ofr_id NOT IN (1381, 9) AND coalesce(is_quote_tmplt, 0) = 0),
sims AS (
    SELECT prod_id, bill_acct_id, trans_prod_id, st_id, prod_ofr_id, prnt_prod_id AS plan_prod_id, cdate, udate, name, etl_date, frst_actv_date, prod_actv_date, edate FROM live
    WHERE prod_ofr_id IN (1381, 9) AND prod_ofr_id IN (SELECT prod_ofr_id FROM prod_ofr)
)
SELECT * FROM sims
