WITH base AS (
    SELECT o.cust_ord_id, o.ord_st_id, o.bsn_flow_spec_id, o.sale_cnl_id, o.item_cnt,
           i.cust_ord_item_id, i.bsn_inter_id, i.ord_item_st_id, i.new_cust_bill_acct_id, i.cust_bill_acct_id, i.cust_acct_id, i.new_cust_acct_id, i.prod_id, i.prod_ofr_id, i.cust_ord_item_tp_id, i.prod_spec_id AS coi_prod_spec_id, i.cust_id, i.new_cust_id, i.ord_trans_tp_id, i.ord_item_actn_tp_id, i.ofr_name, i.prod_num, i.cdate AS coi_cdate, i.cuser AS coi_cuser, i.udate AS coi_udate, i.uuser AS coi_uuser, i.actvt_date, i.inst_addr_id, i.new_inst_addr_id, i.bill_addr_id, i.new_bill_addr_id, i.qty, i.bs_prc_init, i.bs_prc_prd, i.bs_prc_usg, i.tax_bs_prc_init, i.tax_bs_prc_prd, i.tax_bs_prc_usg, i.req_dlv_date, i.actl_dlv_date, i.is_need_shpmt, coalesce(i.dlv_st, 'Order Creation') AS dlv_st, i.dlv_trk_link, i.dlv_trk_num, i.is_slct, i.prod_name,
           b.bsn_inter_spec_id, b.bsn_inter_st_id, b.bsn_inter_rsn_tp_id, b.sale_cnl_id AS bi_sale_cnl_id
    FROM cust_ord_item i
    JOIN cust_ord o ON o.cust_ord_id = i.cust_ord_id
    JOIN bsn_inter b ON b.bsn_inter_id = i.bsn_inter_id
    WHERE b.bsn_inter_spec_id IN (2, 5230, 5150)
)
SELECT * FROM base
