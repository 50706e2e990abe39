SELECT i.cust_ord_item_id, i.prod_ofr_id, o.prod_spec_id, o.prod_ofr_tp_id, o.is_bndl, o.st_id AS prod_ofr_st_id
FROM cust_ord_item i LEFT JOIN prod_ofr o ON o.prod_ofr_id = i.prod_ofr_id
