WITH condo AS (
    SELECT DISTINCT prod_id, condo_unit_id FROM (
        SELECT *, rank() OVER (PARTITION BY prod_id ORDER BY udate DESC NULLS LAST) AS rk
        FROM (SELECT DISTINCT row_id AS prod_id, condo_unit_id, udate FROM addr
              WHERE condo_unit_id IS NOT NULL AND addr_tp_id = 1 AND data_tp_id = 20))
    WHERE rk = 1
)
SELECT p.prod_id, c.condo_unit_id FROM prod p LEFT JOIN condo c ON c.prod_id = p.prod_id
