"""Customer stages on hand-built staging tables."""

from collections import Counter

from dimsmith.plans import customer
from tests.frames import codes, frame, staged, ts

CODES = codes(("GNL_ST", 1, "Active", None), ("CUST_TP", 5, "Person", "P"), ("PARTY_TP", 7, "Individual", "I"))


def _base_tables():
    return {
        "gnl_code": CODES,
        "cust": [
            {"cust_id": 10, "party_id": 100, "st_id": 1, "cust_tp_id": 5},
            {"cust_id": 11, "party_id": 101, "st_id": 1, "cust_tp_id": 5},  # party not staged
            {"cust_id": 12, "party_id": 100, "st_id": 1, "cust_tp_id": 5},  # shares the party
            {"cust_id": 13, "party_id": 100, "st_id": 2, "cust_tp_id": 5},  # unknown status
        ],
        "party": [{"party_id": 100, "party_tp_id": 7, "st_id": 3, "email": " A@X.example ", "cdate": ts(1)}],
        "cust_acct": [{"cust_acct_id": 1, "cust_id": 10, "acct_tp_id": 224}, {"cust_acct_id": 2, "cust_id": 10, "acct_tp_id": 9}],
        "addr": [
            {"addr_id": 1, "row_id": 10, "addr_tp_id": 3, "city_name": "old"},
            {"addr_id": 5, "row_id": 10, "addr_tp_id": 1, "data_tp_id": 20, "city_name": "new"},
        ],
    }


def test_base_grain_and_dropping(spark, scratch):
    inp = staged(spark, scratch, _base_tables())
    base = customer.build_customer_base(inp.table("cust"), inp.table("party"), inp.code_book)
    rows = {r.cust_id: r for r in base.collect()}
    assert set(rows) == {10, 12}
    assert rows[10].email == " A@X.example " and rows[10].st_id_party == 3 and rows[10].party_tp == "Individual"


def test_dimension_counts_and_latest_address(spark, scratch):
    tables = _base_tables()
    tables["cust"].append({"cust_id": 14, "party_id": 100, "st_id": 1, "cust_tp_id": 5})
    inp = staged(spark, scratch, tables)
    dim = {r.cust_id: r for r in customer.build_customer_dimension(inp, enrich=True).collect()}
    assert dim[10].cust_acct_count == 2 and dim[10].city_name == "new"
    assert dim[14].cust_acct_count is None and dim[14].credit_card_count is None and dim[14].city_name is None


def test_referral_ignores_self_referrals(spark):
    dim = spark.createDataFrame([(1,), (2,), (3,)], "cust_id bigint")
    inv = frame(spark, "refer_invit_hstr", [
        {"src_cust_id": 1, "st_id": 10751, "src_alt_val": "555", "trgt_alt_val": "555"},
        {"src_cust_id": 2, "st_id": 10751, "src_alt_val": "555", "trgt_alt_val": "777"},
        {"src_cust_id": 3, "st_id": 10750, "src_alt_val": "555", "trgt_alt_val": "777"},
    ])
    out = dict(customer.add_referral_flag(dim, inv).collect())
    assert out == {1: 0, 2: 1, 3: 0}


def test_preferences_with_system_defaults(spark):
    dim = spark.createDataFrame([(1,), (2,)], "cust_id bigint")
    prefs = frame(spark, "cust_cmmnc_pref", [
        {"cust_id": 1, "ntf_topic_id": 10000, "is_slct": 0, "is_actv": 1},
        {"cust_id": 1, "ntf_topic_id": 10000, "is_slct": 0, "is_actv": 1},
        {"cust_id": 1, "ntf_topic_id": 30000, "is_slct": 1, "is_actv": 0},
    ])
    system = frame(spark, "syst_cmmnc_pref", [
        {"ntf_topic_id": 10000, "is_slct": 1, "is_actv": 1},
        {"ntf_topic_id": 40000, "is_slct": 1, "is_actv": 1},
    ])
    out = {r.cust_id: r for r in customer.add_preferences(dim, prefs, system).collect()}
    assert out[1].is_marketing == 0 and out[1].is_fair_data == 1 and out[1].is_referral_t is None
    assert out[2].is_marketing == 1
    plain = {r.cust_id: r for r in customer.add_preferences(dim, prefs).collect()}
    assert plain[1].is_fair_data is None and plain[2].is_marketing is None


def test_one_row_per_customer_with_several_users_and_memberships(spark):
    dim = spark.createDataFrame([(1, 100)], "cust_id bigint, party_id bigint")
    users = frame(spark, "apl_user", [
        {"party_id": 100, "pref_lang_id": 2, "ntf_pref_lang_id": 1, "st_id": 170},
        {"party_id": 100, "pref_lang_id": 1, "ntf_pref_lang_id": None, "st_id": 176},
    ])
    langs = frame(spark, "lang", [{"lang_id": 1, "name": "English"}, {"lang_id": 2, "name": "Français"}])
    members = frame(spark, "lylty_prg_memb", [{"cust_id": 1}, {"cust_id": 1}])
    out = customer.add_invalid_email(customer.add_languages(customer.add_loyalty_flag(dim, members), users, langs), users)
    rows = out.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.is_prg_memb, r.pref_lang, r.ntf_pref_lang, r.invalid_email) == (1, "English", None, 1)


def test_acquisition_and_gift(spark):
    dim = spark.createDataFrame([(1,), (2,)], "cust_id bigint")
    acq = frame(spark, "cust_acq", [
        {"cust_acq_id": 1, "cust_id": 1, "web_acq_source": "old"},
        {"cust_acq_id": 4, "cust_id": 1, "web_acq_source": "new"},
    ])
    gifts = frame(spark, "dwf_gift_detail", [{"src_cust_id": 1, "trgt_cust_id": None}, {"src_cust_id": 2, "trgt_cust_id": 5}])
    out = {r.cust_id: r for r in customer.add_gift_flag(customer.add_acquisition(dim, acq), gifts).collect()}
    assert out[1].web_acq_source == "new" and out[1].is_gift == 0
    assert out[2].web_acq_source is None and out[2].is_gift == 1


def test_customer_job_loads_and_reruns_idempotently(spark, scratch):
    from dimsmith.sources.sinks import Warehouse
    import datetime as dt

    inp = staged(spark, f"{scratch}/staging", _base_tables())
    wh = Warehouse(spark, f"{scratch}/warehouse")
    run = dt.datetime(2028, 1, 1)
    first = customer.run_customer_job(inp, wh, run)
    snap = {k: Counter(tuple(r) for r in v.collect()) for k, v in first.items()}
    again = customer.run_customer_job(inp, wh, run)
    assert {k: Counter(tuple(r) for r in v.collect()) for k, v in again.items()} == snap
    assert first["dwd_customer"].select("cust_id").distinct().count() == first["dwd_customer"].count()


def test_cards_count_over_all_accounts_of_a_customer(spark):
    dim = spark.createDataFrame([(1,), (2,)], "cust_id bigint")
    accounts = frame(spark, "cust_acct", [{"cust_acct_id": a, "cust_id": c} for a, c in ((1, 1), (2, 1), (3, 2))])
    cards = frame(spark, "credit_card_cust_acct", [{"cust_acct_id": a} for a in (1, 2, 2, 9, None)])
    assert dict(customer.add_card_count(dim, accounts, cards).collect()) == {1: 3, 2: None}
