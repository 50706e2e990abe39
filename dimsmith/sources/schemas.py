"""Declared schemas of the staging tables.

Every staging export is read against one of these schemas instead of letting
Spark infer types. The twelve core tables are always staged; the others feed
optional enrichments and may be absent from an export (see ``Staging.optional``).
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,2)": T.DecimalType(18, 2),
}


def struct(spec: str) -> T.StructType:
    """Builds a nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in re.split(r",(?![^()]*\))", spec):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Core staging tables, in stored column order.
CORE = {
    "gnl_code": struct("code_id bigint, ent_code_name string, name string, shrt_code string"),
    "prod_ofr": struct(
        "prod_ofr_id bigint, name string, prod_spec_id bigint, prod_ofr_tp_id bigint, "
        "is_bndl int, st_id bigint, is_quote_tmplt int"
    ),
    "party": struct(
        "party_id bigint, party_tp_id bigint, st_id bigint, frst_name string, mname string, "
        "lst_name string, nick_name string, brth_date timestamp_ntz, brth_plc string, "
        "gendr_id bigint, org_name string, org_tp_id bigint, tax_id string, email string, "
        "mobile_phone string, refer_code string, sdate timestamp_ntz, edate timestamp_ntz, "
        "cdate timestamp_ntz, cuser bigint, udate timestamp_ntz, uuser bigint"
    ),
    "cust": struct(
        "cust_id bigint, party_id bigint, st_id bigint, cust_tp_id bigint, new_cust_id bigint, "
        "cust_since timestamp_ntz, party_role_id bigint"
    ),
    "cust_acct": struct(
        "cust_acct_id bigint, cust_id bigint, acct_tp_id bigint, acct_sub_tp_id bigint, "
        "name string, cdate timestamp_ntz"
    ),
    "addr": struct(
        "addr_id bigint, row_id bigint, addr_tp_id bigint, data_tp_id bigint, city_id bigint, "
        "city_name string, cntry_id bigint, cntry_name string, condo_unit_id bigint, "
        "udate timestamp_ntz"
    ),
    "prod": struct(
        "prod_id bigint, prod_ofr_id bigint, bill_acct_id bigint, trans_prod_id bigint, "
        "prnt_prod_id bigint, st_id bigint, name string, cdate timestamp_ntz, "
        "udate timestamp_ntz, edate timestamp_ntz, etl_date timestamp_ntz, "
        "frst_actv_date timestamp_ntz, prod_actv_date timestamp_ntz"
    ),
    "prod_prc": struct("prod_id bigint, prc_chrg_tp_id bigint, calc_prod_ofr_prc_val decimal(18,2)"),
    "cust_ord": struct(
        "cust_ord_id bigint, cust_id bigint, ord_st_id bigint, bsn_flow_spec_id bigint, "
        "sale_cnl_id bigint, item_cnt int, cdate timestamp_ntz"
    ),
    "bsn_inter": struct(
        "bsn_inter_id bigint, bsn_inter_spec_id bigint, bsn_inter_st_id bigint, "
        "bsn_inter_rsn_tp_id bigint, sale_cnl_id bigint, cdate timestamp_ntz"
    ),
    "cust_ord_item": struct(
        "cust_ord_item_id bigint, cust_ord_id bigint, bsn_inter_id bigint, ord_item_st_id bigint, "
        "new_cust_bill_acct_id bigint, cust_bill_acct_id bigint, cust_acct_id bigint, "
        "new_cust_acct_id bigint, prod_id bigint, prod_ofr_id bigint, cust_ord_item_tp_id bigint, "
        "prod_spec_id bigint, cust_id bigint, new_cust_id bigint, ord_trans_tp_id bigint, "
        "ord_item_actn_tp_id bigint, ofr_name string, prod_num string, cdate timestamp_ntz, "
        "cuser bigint, udate timestamp_ntz, uuser bigint, actvt_date timestamp_ntz, "
        "inst_addr_id bigint, new_inst_addr_id bigint, bill_addr_id bigint, "
        "new_bill_addr_id bigint, qty int, bs_prc_init decimal(18,2), bs_prc_prd decimal(18,2), "
        "bs_prc_usg decimal(18,2), tax_bs_prc_init decimal(18,2), tax_bs_prc_prd decimal(18,2), "
        "tax_bs_prc_usg decimal(18,2), req_dlv_date timestamp_ntz, actl_dlv_date timestamp_ntz, "
        "is_need_shpmt int, dlv_st string, dlv_trk_link string, dlv_trk_num string, "
        "is_slct int, prod_name string"
    ),
    "cust_ord_char_val": struct(
        "cust_ord_char_val_id bigint, cust_ord_id bigint, char_id bigint, val string, "
        "is_actv int, cdate timestamp_ntz, udate timestamp_ntz"
    ),
}

# Tables that only feed enrichment columns. An export may leave them out.
OPTIONAL = {
    "credit_card_cust_acct": struct("cust_acct_id bigint"),
    "lylty_prg_memb": struct("cust_id bigint"),
    "cust_acq": struct(
        "cust_acq_id bigint, cust_id bigint, web_acq_source string, web_acq_medium string, "
        "web_acq_campaign string, cdate timestamp_ntz"
    ),
    "dwf_gift_detail": struct("src_cust_id bigint, trgt_cust_id bigint"),
    "refer_invit_hstr": struct(
        "src_cust_id bigint, st_id bigint, src_alt_val string, trgt_alt_val string"
    ),
    "cust_cmmnc_pref": struct("cust_id bigint, ntf_topic_id bigint, is_slct int, is_actv int"),
    "syst_cmmnc_pref": struct("ntf_topic_id bigint, is_slct int, is_actv int"),
    "apl_user": struct("party_id bigint, pref_lang_id bigint, ntf_pref_lang_id bigint, st_id bigint"),
    "lang": struct("lang_id bigint, name string"),
    "prod_spec": struct(
        "prod_spec_id bigint, is_bill int, is_chrg int, is_inst_rqrd int, is_shpmt_rqrd int, "
        "st_id bigint"
    ),
    "prod_spec_srvc_spec": struct("prod_spec_id bigint, srvc_spec_id bigint, is_actv int"),
    "srvc_spec": struct("srvc_spec_id bigint, name string"),
    "cust_ord_item_char_val": struct(
        "cust_ord_item_id bigint, char_id bigint, val string, is_actv int"
    ),
    "prod_rel": struct("prod_id1 bigint, prod_id2 bigint"),
    "prod_ofr_lang": struct("prod_ofr_id bigint, lang string, name string"),
    "prod_srvc": struct("prod_id bigint, srvc_id bigint"),
    "srvc": struct("srvc_id bigint, srvc_spec_id bigint"),
    "prod_rsrc": struct("prod_id bigint, rsrc_id bigint"),
    "rsrc": struct("rsrc_id bigint, rsrc_spec_id bigint"),
    "dwt_msisdn_change_hstr": struct(
        "bill_acct_id bigint, prod_id bigint, msisdn_number string, is_current_record int"
    ),
}

ALL = {**CORE, **OPTIONAL}

# In the database, each code set of gnl_code is a table of its own: the set, its table and its id column.
CODE_TABLES = (
    ("GNL_ST", "gnl_st", "gnl_st_id"),
    ("CUST_TP", "cust_tp", "cust_tp_id"),
    ("PARTY_TP", "gnl_tp", "gnl_tp_id"),
    ("CUST_ACCT_SUB_TP", "gnl_tp", "gnl_tp_id"),
    ("ORD_ITEM_ACTN_TP", "ord_item_actn_tp", "ord_item_actn_tp_id"),
    ("BSN_FLOW_SPEC", "bsn_flow_spec", "bsn_flow_spec_id"),
    ("BSN_INTER_SPEC", "bsn_inter_spec", "bsn_inter_spec_id"),
    ("BSN_INTER_ST", "bsn_inter_st", "bsn_inter_st_id"),
    ("ORD_ITEM_ST", "ord_item_st", "ord_item_st_id"),
    ("ORD_ST", "ord_st", "ord_st_id"),
    ("GNL_CHAR", "gnl_char", "char_id"),
    ("PRC_CHRG_TP", "prc_chrg_tp", "prc_chrg_tp_id"),
)
# Tables that the database keeps in the warehouse schema, under their own names.
WAREHOUSE_TABLES = ("dwf_gift_detail", "dwt_msisdn_change_hstr")
