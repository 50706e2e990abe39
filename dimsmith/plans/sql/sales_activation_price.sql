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
),
best AS (
    SELECT prod_id FROM (
        SELECT prod_id, row_number() OVER (PARTITION BY bill_acct_id ORDER BY decoded_st_id ASC NULLS FIRST, prod_id) AS rn
        FROM plans WHERE trans_prod_id IS NULL AND bill_acct_id IS NOT NULL)
    WHERE rn = 1
),
resolved AS (
    SELECT p.prod_id, p.prod_ofr_id, p.bill_acct_id, p.trans_prod_id, p.st_id, p.cdate, p.udate, p.name, p.etl_date, p.frst_actv_date, p.prod_actv_date, p.edate, CAST(NULL AS BIGINT) AS plan_prod_id
    FROM plans p JOIN acct a ON a.bill_acct_id = p.bill_acct_id
    WHERE a.account_class IN ('single', 'chain')
       OR (a.account_class = 'dup_reactivated' AND p.trans_prod_id IS NOT NULL)
       OR (a.account_class IN ('dup_reactivated', 'dup_plain') AND p.prod_id IN (SELECT prod_id FROM best))
),
live AS (SELECT * FROM prod WHERE st_id IS NOT NULL AND st_id NOT IN (10600, 10601, 10604, 10605)),
addon_offers AS (SELECT prod_ofr_id FROM prod_ofr WHERE prod_ofr_id NOT IN (1381, 9) AND coalesce(is_quote_tmplt, 0) = 0),
with_parent AS (
    SELECT prod_id, bill_acct_id, trans_prod_id, st_id, prod_ofr_id, prnt_prod_id AS plan_prod_id, cdate, udate, name, etl_date, frst_actv_date, prod_actv_date, edate FROM live
    WHERE prnt_prod_id IS NOT NULL AND prod_ofr_id IN (SELECT prod_ofr_id FROM addon_offers)
),
orphans AS (
    SELECT prod_id, bill_acct_id, trans_prod_id, st_id, prod_ofr_id, CAST(NULL AS BIGINT) AS plan_prod_id, cdate, udate, name, etl_date, frst_actv_date, prod_actv_date, edate FROM live
    WHERE prnt_prod_id IS NULL AND prod_ofr_id IN (SELECT prod_ofr_id FROM addon_offers)
),
sims AS (
    SELECT prod_id, bill_acct_id, trans_prod_id, st_id, prod_ofr_id, prnt_prod_id AS plan_prod_id, cdate, udate, name, etl_date, frst_actv_date, prod_actv_date, edate FROM live
    WHERE prod_ofr_id IN (1381, 9) AND prod_ofr_id IN (SELECT prod_ofr_id FROM prod_ofr)
),
total AS (
    SELECT prod_id, bill_acct_id, trans_prod_id, st_id, prod_ofr_id, plan_prod_id AS plan_prod_id, cdate, udate, name, etl_date, frst_actv_date, prod_actv_date, edate FROM resolved
    UNION SELECT * FROM with_parent UNION SELECT * FROM orphans UNION SELECT * FROM sims
),
spans AS (
    SELECT p.prod_id, p.bill_acct_id,
           CASE WHEN p.trans_prod_id IS NULL THEN p.frst_actv_date ELSE p.prod_actv_date END AS start_date_plan,
           coalesce(lead(p.prod_actv_date) OVER (PARTITION BY p.bill_acct_id ORDER BY p.prod_id),
                    TIMESTAMP '2028-01-01 00:00:00') AS finish_date_plan
    FROM plans p JOIN acct a ON a.bill_acct_id = p.bill_acct_id
    WHERE a.account_class IN ('single', 'chain')
),
assigned AS (
    SELECT c.prod_id, s.prod_id AS plan_prod_id
    FROM total c
    LEFT JOIN spans s ON s.bill_acct_id = c.bill_acct_id AND s.start_date_plan <= c.cdate AND c.cdate < s.finish_date_plan
    WHERE c.plan_prod_id IS NULL AND c.prod_ofr_id NOT IN (1381, 9)
      AND c.prod_ofr_id IN (SELECT prod_ofr_id FROM prod_ofr WHERE coalesce(is_quote_tmplt, 0) <> 1)
),
merged AS (
    SELECT t.prod_id, t.bill_acct_id, t.trans_prod_id, t.st_id, t.prod_ofr_id,
           coalesce(t.plan_prod_id, a.plan_prod_id) AS plan_prod_id, t.cdate, t.udate, t.name, t.etl_date,
           t.frst_actv_date, t.prod_actv_date, t.edate, pl.prod_ofr_id AS plan_prod_ofr_id
    FROM total t
    LEFT JOIN assigned a ON a.prod_id = t.prod_id
    LEFT JOIN plans pl ON pl.prod_id = coalesce(t.plan_prod_id, a.plan_prod_id)
),
summary AS (
    SELECT m.prod_id, m.bill_acct_id, m.prod_ofr_id, m.trans_prod_id, m.st_id AS prod_st_id, m.cdate AS prod_cdate,
           m.udate AS prod_udate, m.frst_actv_date, m.prod_actv_date, m.edate, m.plan_prod_id, m.plan_prod_ofr_id,
           CAST(coalesce(o.is_quote_tmplt, 0) AS INTEGER) AS is_plan, st.name AS prod_status, cat.shrt_code AS product_category,
           TIMESTAMP '2028-01-01 00:00:00' AS etl_date
    FROM merged m
    LEFT JOIN prod_ofr o ON o.prod_ofr_id = m.prod_ofr_id
    LEFT JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'GNL_ST') st ON st.code_id = m.st_id
    LEFT JOIN (SELECT cust_acct_id, acct_sub_tp_id FROM cust_acct WHERE acct_tp_id = 224) ba ON ba.cust_acct_id = m.bill_acct_id
    LEFT JOIN (SELECT DISTINCT code_id, shrt_code FROM gnl_code WHERE ent_code_name = 'CUST_ACCT_SUB_TP') cat ON cat.code_id = ba.acct_sub_tp_id
),
base AS (
    SELECT o.cust_ord_id, o.ord_st_id, o.bsn_flow_spec_id, o.sale_cnl_id, o.item_cnt,
           i.cust_ord_item_id, i.bsn_inter_id, i.ord_item_st_id, i.new_cust_bill_acct_id, i.cust_bill_acct_id, i.cust_acct_id, i.new_cust_acct_id, i.prod_id, i.prod_ofr_id, i.cust_ord_item_tp_id, i.prod_spec_id AS coi_prod_spec_id, i.cust_id, i.new_cust_id, i.ord_trans_tp_id, i.ord_item_actn_tp_id, i.ofr_name, i.prod_num, i.cdate AS coi_cdate, i.cuser AS coi_cuser, i.udate AS coi_udate, i.uuser AS coi_uuser, i.actvt_date, i.inst_addr_id, i.new_inst_addr_id, i.bill_addr_id, i.new_bill_addr_id, i.qty, i.bs_prc_init, i.bs_prc_prd, i.bs_prc_usg, i.tax_bs_prc_init, i.tax_bs_prc_prd, i.tax_bs_prc_usg, i.req_dlv_date, i.actl_dlv_date, i.is_need_shpmt, coalesce(i.dlv_st, 'Order Creation') AS dlv_st, i.dlv_trk_link, i.dlv_trk_num, i.is_slct, i.prod_name,
           b.bsn_inter_spec_id, b.bsn_inter_st_id, b.bsn_inter_rsn_tp_id, b.sale_cnl_id AS bi_sale_cnl_id
    FROM cust_ord_item i
    JOIN cust_ord o ON o.cust_ord_id = i.cust_ord_id
    JOIN bsn_inter b ON b.bsn_inter_id = i.bsn_inter_id
    WHERE b.bsn_inter_spec_id IN (2, 5230, 5150)
),
decoded AS (
    SELECT b.*, a.name AS ord_item_actn_tp_name, a.shrt_code AS ord_item_actn_tp_shrt_code,
           f.shrt_code AS bsn_flow_spec, s.name AS bsn_inter_spec, t.name AS bsn_inter_st,
           it.name AS ord_item_st, os.name AS ord_st
    FROM base b
    JOIN (SELECT DISTINCT code_id, name, shrt_code FROM gnl_code WHERE ent_code_name = 'ORD_ITEM_ACTN_TP') a ON a.code_id = b.ord_item_actn_tp_id
    JOIN (SELECT DISTINCT code_id, shrt_code FROM gnl_code WHERE ent_code_name = 'BSN_FLOW_SPEC') f ON f.code_id = b.bsn_flow_spec_id
    JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'BSN_INTER_SPEC') s ON s.code_id = b.bsn_inter_spec_id
    JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'BSN_INTER_ST') t ON t.code_id = b.bsn_inter_st_id
    JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'ORD_ITEM_ST') it ON it.code_id = b.ord_item_st_id
    JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'ORD_ST') os ON os.code_id = b.ord_st_id
),
bb AS (
    SELECT DISTINCT c.cust_ord_id, CASE WHEN c.val = '""' THEN NULL ELSE c.val END AS bb_provider
    FROM (SELECT cust_ord_id, val, coalesce(udate, cdate) AS t FROM cust_ord_char_val WHERE is_actv = 1 AND char_id = 10016) c
    WHERE c.t = (SELECT min(coalesce(udate, cdate)) FROM cust_ord_char_val c2
                 WHERE c2.is_actv = 1 AND c2.char_id = 10016 AND c2.cust_ord_id = c.cust_ord_id)
),
condo AS (
    SELECT DISTINCT prod_id, condo_unit_id FROM (
        SELECT *, rank() OVER (PARTITION BY prod_id ORDER BY udate DESC NULLS LAST) AS rk
        FROM (SELECT DISTINCT row_id AS prod_id, condo_unit_id, udate FROM addr
              WHERE condo_unit_id IS NOT NULL AND addr_tp_id = 1 AND data_tp_id = 20))
    WHERE rk = 1
),
prices AS (
    SELECT pp.prod_id, pp.calc_prod_ofr_prc_val AS activation_prc1, g.name AS prc_chrg_tp_name
    FROM prod_prc pp
    LEFT JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'PRC_CHRG_TP') g ON g.code_id = pp.prc_chrg_tp_id
    WHERE pp.prc_chrg_tp_id IN (1, 2)
),
fact AS (
    SELECT d.cust_ord_item_id, d.prod_id, o.is_bndl, s.plan_prod_id AS prnt_prod_id, p.activation_prc1
    FROM decoded d
    LEFT JOIN prod_ofr o ON o.prod_ofr_id = d.prod_ofr_id
    LEFT JOIN summary s ON s.prod_id = d.prod_id
    LEFT JOIN bb ON bb.cust_ord_id = d.cust_ord_id
    LEFT JOIN condo c ON c.prod_id = d.prod_id
    LEFT JOIN dwt_msisdn_change_hstr h
      ON h.is_current_record = 1 AND h.bill_acct_id = d.cust_bill_acct_id AND h.prod_id = coalesce(s.plan_prod_id, d.prod_id)
    JOIN prices p ON p.prod_id = d.prod_id
),
plan_price AS (
    SELECT prnt_prod_id, CAST(sum(coalesce(activation_prc1, 0)) AS DECIMAL(28, 2)) AS plan_prc
    FROM fact WHERE prnt_prod_id IS NOT NULL GROUP BY prnt_prod_id
)
SELECT f.cust_ord_item_id, f.prod_id, f.is_bndl, f.activation_prc1,
       CAST(CASE WHEN f.activation_prc1 IS NULL AND f.is_bndl = 1 THEN pp.plan_prc ELSE f.activation_prc1 END AS DECIMAL(28, 2)) AS activation_prc
FROM fact f LEFT JOIN plan_price pp ON pp.prnt_prod_id = f.prod_id
