-- Status label of every product, NULL when the status is NULL or not a known code.
SELECT p.prod_id, st.name AS prod_status
FROM prod p
LEFT JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'GNL_ST') st ON st.code_id = p.st_id
