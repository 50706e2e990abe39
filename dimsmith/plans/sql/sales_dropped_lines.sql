WITH judged AS (
    SELECT i.cust_ord_item_id, i.cust_ord_id, i.bsn_inter_id, i.prod_id,
           CASE
               WHEN NOT EXISTS (SELECT 1 FROM cust_ord o WHERE o.cust_ord_id = i.cust_ord_id) THEN 'no order'
               WHEN NOT EXISTS (SELECT 1 FROM bsn_inter b WHERE b.bsn_inter_id = i.bsn_inter_id) THEN 'no interaction'
               WHEN NOT EXISTS (SELECT 1 FROM bsn_inter b WHERE b.bsn_inter_id = i.bsn_inter_id
                                AND b.bsn_inter_spec_id IN (2, 5230, 5150)) THEN 'not a sale'
               WHEN NOT EXISTS (SELECT 1 FROM gnl_code WHERE ent_code_name = 'ORD_ITEM_ACTN_TP' AND code_id = i.ord_item_actn_tp_id)
                 OR NOT EXISTS (SELECT 1 FROM gnl_code WHERE ent_code_name = 'ORD_ITEM_ST' AND code_id = i.ord_item_st_id)
                 OR NOT EXISTS (SELECT 1 FROM cust_ord o
                                JOIN gnl_code s ON s.ent_code_name = 'ORD_ST' AND s.code_id = o.ord_st_id
                                JOIN gnl_code f ON f.ent_code_name = 'BSN_FLOW_SPEC' AND f.code_id = o.bsn_flow_spec_id
                                WHERE o.cust_ord_id = i.cust_ord_id)
                 OR NOT EXISTS (SELECT 1 FROM bsn_inter b
                                JOIN gnl_code s ON s.ent_code_name = 'BSN_INTER_SPEC' AND s.code_id = b.bsn_inter_spec_id
                                JOIN gnl_code t ON t.ent_code_name = 'BSN_INTER_ST' AND t.code_id = b.bsn_inter_st_id
                                WHERE b.bsn_inter_id = i.bsn_inter_id AND b.bsn_inter_spec_id IN (2, 5230, 5150)) THEN 'unknown code'
               WHEN NOT EXISTS (SELECT 1 FROM prod_prc p WHERE p.prod_id = i.prod_id AND p.prc_chrg_tp_id IN (1, 2)) THEN 'no price'
           END AS reason
    FROM cust_ord_item i
)
SELECT * FROM judged WHERE reason IS NOT NULL
