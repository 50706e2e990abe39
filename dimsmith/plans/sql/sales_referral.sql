WITH top AS (
    SELECT DISTINCT c.cust_ord_id, c.char_id, c.val
    FROM cust_ord_char_val c
    WHERE c.is_actv = 1 AND c.char_id = 420
      AND c.cust_ord_char_val_id = (SELECT max(cust_ord_char_val_id) FROM cust_ord_char_val c2
                                    WHERE c2.is_actv = 1 AND c2.char_id = 420 AND c2.cust_ord_id = c.cust_ord_id)
)
SELECT t.cust_ord_id, t.char_id AS gnl_char_id, t.val AS refer_val, g.shrt_code AS refer_shrt_code
FROM top t LEFT JOIN (SELECT DISTINCT code_id, shrt_code FROM gnl_code WHERE ent_code_name = 'GNL_CHAR') g ON g.code_id = t.char_id
