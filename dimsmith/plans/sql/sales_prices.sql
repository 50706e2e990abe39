WITH prices AS (
    SELECT pp.prod_id, pp.calc_prod_ofr_prc_val AS activation_prc1, g.name AS prc_chrg_tp_name
    FROM prod_prc pp
    LEFT JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'PRC_CHRG_TP') g ON g.code_id = pp.prc_chrg_tp_id
    WHERE pp.prc_chrg_tp_id IN (1, 2)
)
SELECT i.cust_ord_item_id, i.prod_id, p.activation_prc1, p.prc_chrg_tp_name
FROM cust_ord_item i JOIN prices p ON p.prod_id = i.prod_id
