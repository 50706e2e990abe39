WITH plans AS (
    SELECT prod_id, prod_ofr_id, bill_acct_id, trans_prod_id, st_id, cdate, udate, name, etl_date,
           frst_actv_date, prod_actv_date, edate,
           CAST(CASE st_id WHEN 10606 THEN 1 WHEN 10603 THEN 2 WHEN 10607 THEN 3 WHEN 10602 THEN 4 END AS INTEGER) AS decoded_st_id
    FROM prod
    WHERE st_id IS NOT NULL AND st_id NOT IN (10600, 10601, 10604, 10605)
      AND prod_ofr_id IN (SELECT prod_ofr_id FROM prod_ofr WHERE is_quote_tmplt = 1)
),
acct AS (
    SELECT bill_acct_id, n_plans, n_orig,
           CASE WHEN n_plans = 1 THEN 'single' WHEN n_orig <= 1 THEN 'chain'
                WHEN n_plans > n_orig THEN 'dup_reactivated' ELSE 'dup_plain' END AS account_class
    FROM (SELECT bill_acct_id, CAST(count(*) AS BIGINT) AS n_plans,
                 CAST(count(*) FILTER (WHERE trans_prod_id IS NULL) AS BIGINT) AS n_orig
          FROM plans WHERE bill_acct_id IS NOT NULL GROUP BY bill_acct_id)
)
SELECT bill_acct_id, n_plans, n_orig, account_class FROM acct
