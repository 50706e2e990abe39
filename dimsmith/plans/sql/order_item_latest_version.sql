SELECT DISTINCT * EXCLUDE (latest_t)
FROM (SELECT *, max(coalesce(udate, cdate)) OVER (PARTITION BY cust_ord_item_id) AS latest_t FROM cust_ord_item)
WHERE coalesce(udate, cdate) = latest_t
