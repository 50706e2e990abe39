"""Sales stages on hand-built rows."""

from collections import Counter

from dimsmith.plans import orders, sales
from dimsmith.plans.codes import DEFAULT_CODES
from tests.frames import frame, money, ts


def test_earliest_empty_marker_hides_later_provider(spark):
    vals = frame(spark, "cust_ord_char_val", [
        {"cust_ord_char_val_id": 1, "cust_ord_id": 1, "char_id": 10016, "val": '""', "is_actv": 1, "cdate": ts(1)},
        {"cust_ord_char_val_id": 2, "cust_ord_id": 1, "char_id": 10016, "val": "X", "is_actv": 1, "cdate": ts(2)},
        {"cust_ord_char_val_id": 3, "cust_ord_id": 2, "char_id": 10016, "val": "", "is_actv": 1, "cdate": ts(1)},
        {"cust_ord_char_val_id": 4, "cust_ord_id": 2, "char_id": 10016, "val": " Y ", "is_actv": 1, "cdate": ts(3), "udate": ts(1)},
    ])
    out = Counter(tuple(r) for r in sales.build_broadband_providers(vals).collect())
    assert out == Counter([(1, None), (2, ""), (2, " Y ")])


def test_mnp_text_is_kept_without_conversion(spark):
    vals = frame(spark, "cust_ord_char_val", [
        {"cust_ord_char_val_id": 1, "cust_ord_id": 1, "char_id": 526, "val": "0", "is_actv": 1, "cdate": ts(1)},
        {"cust_ord_char_val_id": 2, "cust_ord_id": 1, "char_id": 526, "val": "yes", "is_actv": 1, "cdate": ts(1)},
        {"cust_ord_char_val_id": 2, "cust_ord_id": 1, "char_id": 526, "val": "yes", "is_actv": 1, "cdate": ts(1)},
    ])
    mnp = sales.build_order_mnp(vals).withColumnRenamed("is_mnp", "order_is_mnp")
    lines = spark.createDataFrame([(1, "MOBILE", None), (1, "BROADBAND", "P")], "cust_ord_id bigint, product_category string, provider string")
    out = sales.add_mnp_flag(sales.add_by_key(lines, mnp, "cust_ord_id")).select("product_category", "is_mnp").collect()
    assert sorted(map(tuple, out)) == [("BROADBAND", "1"), ("MOBILE", "yes")]


def test_condo_unit_of_latest_address_only(spark):
    prod = frame(spark, "prod", [{"prod_id": 1, "prod_ofr_id": 1, "cdate": ts(1)}, {"prod_id": 2, "prod_ofr_id": 1, "cdate": ts(1)}])
    addr = frame(spark, "addr", [
        {"addr_id": 1, "row_id": 1, "addr_tp_id": 1, "data_tp_id": 20, "condo_unit_id": 11, "udate": ts(1)},
        {"addr_id": 2, "row_id": 1, "addr_tp_id": 1, "data_tp_id": 20, "condo_unit_id": 12, "udate": ts(2)},
        {"addr_id": 3, "row_id": 1, "addr_tp_id": 1, "data_tp_id": 20, "condo_unit_id": 13, "udate": None},
        {"addr_id": 4, "row_id": 2, "addr_tp_id": 3, "data_tp_id": 20, "condo_unit_id": 14, "udate": ts(2)},
    ])
    assert Counter(tuple(r) for r in sales.build_condo_units(prod, addr, DEFAULT_CODES).collect()) == Counter([(1, 12), (2, None)])


def test_bundle_without_price_takes_summed_child_prices(spark):
    schema = "cust_ord_item_id bigint, prod_id bigint, prnt_prod_id bigint, is_bndl int, activation_prc1 decimal(18,2)"
    fact = spark.createDataFrame([
        (1, 100, None, 1, None),  # the bundle, its price row holds NULL
        (2, 201, 100, 0, money(10)),
        (3, 202, 100, 0, None),
        (4, 203, 100, 0, money(5)),
        (5, 300, None, 0, money(7)),
    ], schema)
    out = {r.cust_ord_item_id: r.activation_prc for r in sales.add_activation_price(fact).collect()}
    assert out == {1: money(15), 2: money(10), 3: None, 4: money(5), 5: money(7)}


def test_unpriced_lines_drop_unless_kept(spark):
    lines = spark.createDataFrame([(1, 100), (2, 200)], "cust_ord_item_id bigint, prod_id bigint")
    prices = spark.createDataFrame([(100, money(3), "Activation")], "prod_id bigint, activation_prc1 decimal(18,2), prc_chrg_tp_name string")
    assert [r.cust_ord_item_id for r in sales.add_prices(lines, prices).collect()] == [1]
    assert sales.add_prices(lines, prices, keep_unpriced=True).count() == 2


def test_provider_uses_broadband_only_without_mobile_provider(spark):
    df = spark.createDataFrame(
        [("BROADBAND", None, "BB"), ("BROADBAND", "M", "BB"), ("MOBILE", None, "BB"), ("broadband", None, "BB")],
        "product_category string, mobile_provider string, bb_provider string",
    )
    assert [r.provider for r in sales.add_provider(df).collect()] == ["BB", "M", None, None]


def test_item_providers_pivot_active_attributes(spark):
    vals = frame(spark, "cust_ord_item_char_val", [
        {"cust_ord_item_id": 1, "char_id": 527, "val": "A", "is_actv": 1},
        {"cust_ord_item_id": 1, "char_id": 591, "val": "B", "is_actv": 1},
        {"cust_ord_item_id": 1, "char_id": 591, "val": "C", "is_actv": 0},
    ])
    r = sales.build_item_providers(vals).collect()[0]
    assert (r.mnp_provider, r.mobile_provider, r.mnp_new_provider) == ("A", "B", None)


def test_msisdn_by_account_and_plan_else_product(spark):
    lines = spark.createDataFrame([(1, 10, None, 5), (2, 11, 10, 5)], "cust_ord_item_id bigint, prod_id bigint, prnt_prod_id bigint, cust_bill_acct_id bigint")
    # Phone numbers made up for the test.
    hist = frame(spark, "dwt_msisdn_change_hstr", [
        {"bill_acct_id": 5, "prod_id": 10, "msisdn_number": "555-1", "is_current_record": 1},
        {"bill_acct_id": 5, "prod_id": 10, "msisdn_number": "555-0", "is_current_record": 0},
    ])
    out = dict(sales.add_msisdn(lines, hist).select("cust_ord_item_id", "msisdn_number").collect())
    assert out == {1: "555-1", 2: "555-1"}


def test_plan_price_sums_over_the_fact_grain(spark):
    fact = spark.createDataFrame([(100, money(2)), (100, money(2)), (100, None), (None, money(9))], "prnt_prod_id bigint, activation_prc1 decimal(18,2)")
    rows = sales.plan_prices(fact).collect()
    assert [(r.prnt_prod_id, r.plan_prc) for r in rows] == [(100, money(4))]


def test_each_active_service_of_the_specification_gives_a_row(spark):
    lines = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "cust_ord_item_id bigint, prod_spec_id bigint")
    bridge = frame(spark, "prod_spec_srvc_spec", [
        {"prod_spec_id": 7, "srvc_spec_id": 70, "is_actv": 1},
        {"prod_spec_id": 7, "srvc_spec_id": 71, "is_actv": 1},
        {"prod_spec_id": 7, "srvc_spec_id": 72, "is_actv": 0},
    ])
    services = frame(spark, "srvc_spec", [{"srvc_spec_id": 70, "name": "Voice"}, {"srvc_spec_id": 72, "name": "Data"}])
    out = sales.add_service_spec(lines, bridge, services).select("cust_ord_item_id", "srvc_spec_id", "srvc_spec_name")
    assert Counter(map(tuple, out.collect())) == Counter([(1, 70, "Voice"), (1, 71, None), (2, None, None), (3, None, None)])


def test_specification_flags_keep_one_row_per_line(spark):
    lines = spark.createDataFrame([(1, 7), (2, 8)], "cust_ord_item_id bigint, prod_spec_id bigint")
    spec = {"prod_spec_id": 7, "is_bill": 1, "is_chrg": 0, "is_inst_rqrd": 1, "is_shpmt_rqrd": 0, "st_id": 5}
    out = sales.add_spec_flags(lines, frame(spark, "prod_spec", [spec, spec]))
    rows = out.select("cust_ord_item_id", "is_bill", "is_chrg", "is_inst_rqrd", "is_shpmt_rqrd", "prod_spec_st_id").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 0, 1, 0, 5), (2, None, None, None, None, None)]


def test_line_columns_join_every_copy_and_missing_keys(spark):
    row = {"cust_ord_item_id": 1, "cust_ord_id": 1, "bsn_inter_id": 1, "prod_id": 1, "cust_id": None, "ofr_name": "a", "prod_spec_id": 7}
    items = frame(spark, "cust_ord_item", [row, row, row | {"cust_id": 5, "ofr_name": "b"}, row | {"cust_ord_item_id": None, "ofr_name": "c"}])
    keys = items.select(*sales.LINE_KEYS).distinct()
    assert keys.count() == 3
    out = sales.add_line_columns(keys.withColumn("seen", keys["cust_id"]), items)
    found = Counter((r["cust_ord_item_id"], r["ofr_name"], r["coi_prod_spec_id"], r["seen"]) for r in out.collect())
    assert found == Counter({(1, "a", 7, None): 2, (1, "b", 7, 5): 1, (None, "c", 7, None): 1})


def test_only_lines_with_several_rows_are_compared(spark):
    rows = [(1, "a", 1), (2, "b", 1), (2, "b", 1), (3, "c", 1), (3, "d", 2), (None, "e", 1), (None, "e", 1)]
    items = frame(spark, "cust_ord_item", [{"cust_ord_item_id": i, "ofr_name": n, "cdate": ts(day)} for i, n, day in rows])
    names = lambda df: sorted(r["ofr_name"] for r in df.collect())
    assert names(orders.lines_with_several_rows(items)) == ["b", "b", "c", "d", "e", "e"]
    assert names(orders.superseded_rows(items)) == names(orders.superseded_rows(items, orders.latest_versions(items))) == ["b", "c", "e"]
