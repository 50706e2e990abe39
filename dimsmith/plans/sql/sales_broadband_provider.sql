WITH bb AS (
    SELECT DISTINCT c.cust_ord_id, CASE WHEN c.val = '""' THEN NULL ELSE c.val END AS bb_provider
    FROM (SELECT cust_ord_id, val, coalesce(udate, cdate) AS t FROM cust_ord_char_val WHERE is_actv = 1 AND char_id = 10016) c
    WHERE c.t = (SELECT min(coalesce(udate, cdate)) FROM cust_ord_char_val c2
                 WHERE c2.is_actv = 1 AND c2.char_id = 10016 AND c2.cust_ord_id = c.cust_ord_id)
)
SELECT * FROM bb
