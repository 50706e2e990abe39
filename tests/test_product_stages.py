"""Product stages on hand-built staging tables."""

import datetime as dt

from dimsmith.plans import product
from dimsmith.plans.product import ProductStages, add_localized_names, build_specs, orphan_products
from tests.frames import codes, frame, staged, ts

OFFERS = [
    {"prod_ofr_id": 10, "is_quote_tmplt": 1},  # plan offer
    {"prod_ofr_id": 20, "is_quote_tmplt": None},  # add-on offer
    {"prod_ofr_id": 9, "is_quote_tmplt": 0},  # SIM order
]
GNL = codes(("GNL_ST", 10606, "Active", None), ("CUST_ACCT_SUB_TP", 1, "Mobile", "MOBILE"))


def _stages(spark, folder, prods, accounts=()):
    inp = staged(spark, folder, {
        "prod": prods, "prod_ofr": OFFERS, "gnl_code": GNL,
        "cust_acct": list(accounts) or [{"cust_acct_id": 1, "cust_id": 1, "acct_tp_id": 224, "acct_sub_tp_id": 1}],
    })
    return ProductStages(inp, dt.datetime(2028, 1, 1))


def plan(pid, acct, st, trans=None, actv=None, first=None):
    return {"prod_id": pid, "prod_ofr_id": 10, "bill_acct_id": acct, "st_id": st, "trans_prod_id": trans,
            "cdate": ts(1), "prod_actv_date": actv, "frst_actv_date": first}


def test_duplicate_originals_keep_best_priority(spark, scratch):
    st = _stages(spark, scratch, [plan(1, 1, 10603), plan(2, 1, 10606)])
    assert [r.prod_id for r in st.resolved.collect()] == [2]
    assert sorted(r.prod_id for r in st.total.collect()) == [2]


def test_unmapped_status_sorts_first(spark, scratch):
    st = _stages(spark, scratch, [plan(1, 1, 10606), plan(2, 1, 10608)])
    assert [r.prod_id for r in st.resolved.collect()] == [2]


def test_reactivated_account_keeps_reactivations_and_best_original(spark, scratch):
    st = _stages(spark, scratch, [plan(1, 1, 10603), plan(2, 1, 10606), plan(3, 1, 10607, trans=1)])
    assert sorted(r.prod_id for r in st.resolved.collect()) == [2, 3]
    assert {r.account_class for r in st.accounts.collect()} == {"dup_reactivated"}


def test_sim_order_present_once_without_span_plan(spark, scratch):
    sim = {"prod_id": 5, "prod_ofr_id": 9, "bill_acct_id": 1, "st_id": 10606, "cdate": ts(5)}
    st = _stages(spark, scratch, [plan(1, 1, 10606, first=ts(1)), sim])
    rows = [r for r in st.merged.collect() if r.prod_id == 5]
    assert len(rows) == 1 and rows[0].plan_prod_id is None


def test_span_boundary_belongs_to_the_next_plan(spark, scratch):
    addon = {"prod_id": 7, "prod_ofr_id": 20, "bill_acct_id": 1, "st_id": 10606, "cdate": ts(10)}
    prods = [plan(1, 1, 10606, first=ts(1)), plan(2, 1, 10606, trans=1, actv=ts(10)), addon]
    st = _stages(spark, scratch, prods)
    merged = {r.prod_id: r for r in st.merged.collect()}
    assert merged[7].plan_prod_id == 2 and merged[7].plan_prod_ofr_id == 10
    spans = {r.prod_id: r for r in st.spans.collect()}
    assert spans[1].finish_date_plan == ts(10) and spans[2].finish_date_plan == dt.datetime(2028, 1, 1)


def test_product_zero_is_a_real_plan_and_missing_plans_match_nothing(spark, scratch):
    orphan = {"prod_id": 8, "prod_ofr_id": 20, "bill_acct_id": None, "st_id": 10606, "cdate": ts(3)}
    st = _stages(spark, scratch, [plan(0, 1, 10606, first=ts(1)), orphan])
    merged = {r.prod_id: r for r in st.merged.collect()}
    assert merged[8].plan_prod_id is None and merged[8].plan_prod_ofr_id is None
    summary = {r.prod_id: r for r in st.summary().collect()}
    assert summary[0].is_plan == 1 and summary[0].product_category == "MOBILE" and summary[8].is_plan == 0


def test_translations_take_greatest_and_fall_back(spark, scratch):
    st = _stages(spark, scratch, [plan(1, 1, 10606)])
    df = spark.createDataFrame([(1, 10, "own name")], "prod_id bigint, prod_ofr_id bigint, name string")
    tr = frame(spark, "prod_ofr_lang", [
        {"prod_ofr_id": 10, "lang": "en", "name": "Alpha"},
        {"prod_ofr_id": 10, "lang": "en", "name": "Beta"},
        {"prod_ofr_id": 10, "lang": "de", "name": "Zeta"},
    ])
    r = add_localized_names(df, tr, st.inp.offers).collect()[0]
    assert (r.prod_name_en, r.prod_name_fr, r.is_plan) == ("Beta", "own name", 1)


def test_specs_give_one_row_per_pair(spark):
    ps = frame(spark, "prod_srvc", [{"prod_id": 1, "srvc_id": s} for s in (1, 2)])
    sv = frame(spark, "srvc", [{"srvc_id": s, "srvc_spec_id": 100 + s} for s in (1, 2)])
    pr = frame(spark, "prod_rsrc", [{"prod_id": 1, "rsrc_id": r} for r in (1, 2, 3)] + [{"prod_id": 2, "rsrc_id": 1}])
    rs = frame(spark, "rsrc", [{"rsrc_id": r, "rsrc_spec_id": 200 + r} for r in (1, 2, 3)])
    rows = build_specs(ps, sv, pr, rs).collect()
    assert len([r for r in rows if r.prod_id == 1]) == 6
    assert [(r.srvc_spec_id, r.rsrc_spec_id) for r in rows if r.prod_id == 2] == [(None, 201)]


def test_orphans_inherit_the_plan_of_a_related_product(spark, scratch):
    addon = lambda pid, parent=None: {"prod_id": pid, "prod_ofr_id": 20, "bill_acct_id": 1, "st_id": 10606, "cdate": ts(5), "prnt_prod_id": parent}
    st = _stages(spark, scratch, [plan(1, 1, 10606), addon(30, parent=1), addon(31), addon(32), addon(33)])
    # 31 is related to an add-on with a plan, 32 to one without.
    relations = frame(spark, "prod_rel", [{"prod_id1": 30, "prod_id2": 31}, {"prod_id1": 31, "prod_id2": 32}])
    rows = orphan_products(st.inp.table("prod"), st.inp.offers, relations=relations).collect()
    assert sorted((r.prod_id, r.plan_prod_id) for r in rows) == [(31, 1), (32, None), (33, None)]


def test_many_products_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(product, "ROWS_AT_ONCE", 2)
    columns = ", ".join(f"{c} long" for c in product.PRODUCT_COLUMNS)
    rows = spark.createDataFrame([(i // 2,) * len(product.PRODUCT_COLUMNS) for i in range(200)], columns)
    total = product.total_products(rows.limit(50), rows, 200)
    assert total.rdd.getNumPartitions() == 100
    assert sorted(r["prod_id"] for r in total.collect()) == list(range(100))
