SELECT cust_ord_id,
       max(val) FILTER (WHERE char_id = 420) AS referral_code,
       max(val) FILTER (WHERE char_id = 10016) AS bb_provider,
       max(val) FILTER (WHERE char_id = 526) AS mnp
FROM cust_ord_char_val
WHERE is_actv = 1 AND char_id IN (420, 10016, 526)
GROUP BY cust_ord_id
