WITH mnp AS (
    SELECT DISTINCT c.cust_ord_id, c.val AS is_mnp
    FROM cust_ord_char_val c
    WHERE c.is_actv = 1 AND c.char_id = 526
      AND c.cust_ord_char_val_id = (SELECT max(cust_ord_char_val_id) FROM cust_ord_char_val c2
                                    WHERE c2.is_actv = 1 AND c2.char_id = 526 AND c2.cust_ord_id = c.cust_ord_id)
)
SELECT * FROM mnp
