SELECT * FROM cust_ord_item
