-- One row per customer whose party is staged and whose three codes decode.
SELECT c.cust_id, c.party_id, c.st_id AS st_id_cust, c.cust_tp_id, c.new_cust_id, c.cust_since,
       p.party_tp_id, p.st_id AS st_id_party, p.frst_name, p.mname, p.lst_name, p.nick_name,
       p.brth_date, p.brth_plc, p.gendr_id, p.org_name, p.org_tp_id, p.tax_id, p.email,
       p.mobile_phone, p.refer_code, p.sdate AS sdate_party, p.edate AS edate_party,
       p.cdate AS cdate_party, p.cuser AS cuser_party, p.udate AS udate_party, p.uuser AS uuser_party,
       st.name AS st, ct.name AS cust_tp, pt.name AS party_tp
FROM cust c
JOIN party p ON p.party_id = c.party_id
JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'GNL_ST') st ON st.code_id = c.st_id
JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'CUST_TP') ct ON ct.code_id = c.cust_tp_id
JOIN (SELECT DISTINCT code_id, name FROM gnl_code WHERE ent_code_name = 'PARTY_TP') pt ON pt.code_id = p.party_tp_id
