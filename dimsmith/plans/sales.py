"""Sales fact: one row per sales order line, charge and service, with its labels and prices.

The fact starts from order lines of sales interactions and is widened by
keyed left joins. These run on the lines' keys alone; the lines' own many
columns join the result once, and lines without a price are left out before. Joins that share a key are chained so that Spark
keeps the rows partitioned by that key between them: order-level attributes on
``cust_ord_id``, product-level ones on ``prod_id``. Code and offer tables are
broadcast after a size check.

The fact's grain is deliberate: a line is repeated per active
service, per price row of charge types 1 and 2, per product-summary row
(overlapping plan spans), per earliest broadband-provider value and per
latest condominium unit. The parent plan price sums over that grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import flag, null_if_text
from dimsmith.operators import load
from dimsmith.operators.lookup import CodeBook, SmallTable, hint_small, may_match
from dimsmith.operators.reshape import pivot_max
from dimsmith.operators.selection import earliest_rows, exists_flag, latest_rows, row_with_greatest
from dimsmith.operators.skew import heavy_keys, shared_join
from dimsmith.plans import codes as C
from dimsmith.plans.context import DEFAULT_RUN_TS, PipelineInputs, inputs
from dimsmith.plans.product import ProductStages
from dimsmith.sources.schemas import CORE
from dimsmith.sources.sinks import Warehouse, materialize, run_tag

KEY = "cust_ord_item_id"
ORDER_COLUMNS = ["cust_ord_id", "ord_st_id", "bsn_flow_spec_id", "sale_cnl_id", "item_cnt"]
ITEM_RENAMES = {"prod_spec_id": "coi_prod_spec_id", "cdate": "coi_cdate", "cuser": "coi_cuser",
                "udate": "coi_udate", "uuser": "coi_uuser"}
INTERACTION_COLUMNS = ["bsn_inter_spec_id", "bsn_inter_st_id", "bsn_inter_rsn_tp_id", "bi_sale_cnl_id"]
LABEL_COLUMNS = ["ord_item_actn_tp_name", "ord_item_actn_tp_shrt_code", "bsn_flow_spec", "bsn_inter_spec",
                 "bsn_inter_st", "ord_item_st", "ord_st"]
WORK_COLUMNS = ("mobile_provider", "activation_prc1")
# What other tables add to a line depends on these of its columns, apart from code and offer tables.
LINE_KEYS = [KEY, "cust_ord_id", "bsn_inter_id", "prod_id", "cust_id", "cust_bill_acct_id"]


# ---------------------------------------------------------------- order-level attributes


def active_attributes(char_vals: DataFrame, char_id: int) -> DataFrame:
    return char_vals.where((F.col("is_actv") == 1) & (F.col("char_id") == char_id))


def build_referrals(char_vals: DataFrame, code_book: CodeBook, codes=C.DEFAULT_CODES) -> DataFrame:
    """Per order: the active referral attribute with the highest value id, with its short code.

    Rows sharing a ``cust_ord_char_val_id`` are copies of one row, so the
    highest id names one row: a single grouped maximum, combined map-side.
    """
    top = row_with_greatest(
        active_attributes(char_vals, codes.referral_char), "cust_ord_id", "cust_ord_char_val_id", ["char_id", "val"]
    )
    refs = top.select("cust_ord_id", F.col("char_id").alias("gnl_char_id"), F.col("val").alias("refer_val"))
    return code_book.decode(refs, "gnl_char_id", C.GNL_CHAR, {"shrt_code": "refer_shrt_code"}, "left").select(
        "cust_ord_id", "gnl_char_id", "refer_val", "refer_shrt_code"
    )


def build_broadband_providers(char_vals: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """Per order: the earliest active broadband-provider values, by ``coalesce(udate, cdate)``.

    All values tied at the earliest time survive, one row per distinct value.
    The two-character text ``""`` becomes NULL only after choosing the
    earliest, so an earliest ``""`` hides later values.
    """
    cand = active_attributes(char_vals, codes.broadband_provider_char).select(
        "cust_ord_id", "val", F.coalesce(F.col("udate"), F.col("cdate")).alias("__at")
    ).distinct()
    earliest = earliest_rows(cand, ["cust_ord_id"], "__at")
    return earliest.select(
        "cust_ord_id", null_if_text(F.col("val"), codes.empty_value_marker).alias("bb_provider")
    ).distinct()


def build_order_mnp(char_vals: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """Per order: the active number-portability value with the highest value id, as stored text.

    One grouped maximum, as for referrals: rows sharing the id are copies.
    """
    top = row_with_greatest(
        active_attributes(char_vals, codes.order_mnp_char), "cust_ord_id", "cust_ord_char_val_id", ["val"]
    )
    return top.select("cust_ord_id", F.col("val").alias("is_mnp"))


def build_order_attributes(char_vals: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """One row per order with an active referral, broadband or portability attribute.

    Each column is the greatest value of that attribute by code-point order,
    as stored; ``""`` and the empty string are ordinary values here.
    """
    active = char_vals.where(F.col("is_actv") == 1)
    return pivot_max(
        active, "cust_ord_id", "char_id", "val",
        [("referral_code", codes.referral_char), ("bb_provider", codes.broadband_provider_char),
         ("mnp", codes.order_mnp_char)],
    )


def build_item_providers(item_char_vals: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """Per order line: porting, mobile and new porting provider from its active item attributes."""
    active = item_char_vals.where(F.col("is_actv") == 1)
    return pivot_max(active, KEY, "char_id", "val", list(codes.item_provider_chars))


# ---------------------------------------------------------------- product-level attributes


def build_condo_units(prod: DataFrame, addr: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """Per product: the condominium units of its most recently updated product addresses.

    Equal ``(condo_unit_id, udate)`` pairs count once; a NULL ``udate`` ranks
    below every date. A product without one keeps a row with NULL.
    """
    cand = addr.where(
        F.col("condo_unit_id").isNotNull()
        & (F.col("addr_tp_id") == codes.product_address_type)
        & (F.col("data_tp_id") == codes.product_address_data_type)
    ).select(F.col("row_id").alias("prod_id"), "condo_unit_id", "udate").distinct()
    best = latest_rows(cand, ["prod_id"], "udate").select("prod_id", "condo_unit_id").distinct()
    return prod.select("prod_id").join(best, "prod_id", "left")


def build_prices(prod_prc: DataFrame, code_book: CodeBook, codes=C.DEFAULT_CODES) -> DataFrame:
    """Activation price rows (charge types 1 and 2) per product, repeated rows kept, with type name."""
    prices = prod_prc.where(F.col("prc_chrg_tp_id").isin(list(codes.activation_charge_types))).select(
        "prod_id", F.col("calc_prod_ofr_prc_val").alias("activation_prc1"), "prc_chrg_tp_id"
    )
    named = code_book.decode(prices, "prc_chrg_tp_id", C.PRC_CHRG_TP, {"name": "prc_chrg_tp_name"}, "left")
    return named.drop("prc_chrg_tp_id")


def priced_lines(items: DataFrame, prices: DataFrame) -> DataFrame:
    """``items`` without most of those whose product has no row in ``prices``, found without a shuffle."""
    return may_match(items, prices, ["prod_id"], "__priced").where("__priced").drop("__priced")


# ---------------------------------------------------------------- line stages


def sales_lines(items: DataFrame, orders: DataFrame, interactions: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """Order lines of sales interactions, with any of their columns, joined to their order and interaction.

    Lines whose order or interaction is missing drop; repeated lines each keep a row.
    """
    o = orders.select(*ORDER_COLUMNS)
    item_cols = [F.col(c).alias(ITEM_RENAMES.get(c, c)) for c in items.columns if c != "cust_ord_id"]
    i = items.select("cust_ord_id", *item_cols)
    bi = interactions.where(F.col("bsn_inter_spec_id").isin(list(codes.sales_interaction_specs))).select(
        "bsn_inter_id", "bsn_inter_spec_id", "bsn_inter_st_id", "bsn_inter_rsn_tp_id",
        F.col("sale_cnl_id").alias("bi_sale_cnl_id"),
    )
    base = i.join(bi, "bsn_inter_id", "inner").join(o, "cust_ord_id", "inner")
    columns = ORDER_COLUMNS + [ITEM_RENAMES.get(c, c) for c in items.columns if c != "cust_ord_id"] + INTERACTION_COLUMNS
    return base.select(*columns)


def with_delivery_status(lines: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """``lines``, where a NULL ``dlv_st`` becomes the default delivery status."""
    return lines.withColumn("dlv_st", F.coalesce(F.col("dlv_st"), F.lit(codes.default_delivery_status)))


def build_sales_base(items: DataFrame, orders: DataFrame, interactions: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """``sales_lines`` with their delivery status."""
    return with_delivery_status(sales_lines(items, orders, interactions, codes), codes)


def add_labels(fact: DataFrame, code_book: CodeBook) -> DataFrame:
    """Labels of the six coded roles; a line whose code is NULL or unknown in any role drops."""
    f = code_book.decode(fact, "ord_item_actn_tp_id", C.ORD_ITEM_ACTN_TP,
                         {"name": "ord_item_actn_tp_name", "shrt_code": "ord_item_actn_tp_shrt_code"}, "inner")
    f = code_book.decode(f, "bsn_flow_spec_id", C.BSN_FLOW_SPEC, {"shrt_code": "bsn_flow_spec"}, "inner")
    f = code_book.decode(f, "bsn_inter_spec_id", C.BSN_INTER_SPEC, {"name": "bsn_inter_spec"}, "inner")
    f = code_book.decode(f, "bsn_inter_st_id", C.BSN_INTER_ST, {"name": "bsn_inter_st"}, "inner")
    f = code_book.decode(f, "ord_item_st_id", C.ORD_ITEM_ST, {"name": "ord_item_st"}, "inner")
    return code_book.decode(f, "ord_st_id", C.ORD_ST, {"name": "ord_st"}, "inner")


def add_offer_spec(fact: DataFrame, offers: SmallTable) -> DataFrame:
    """The line's offer: its specification, type, bundle flag and status; NULLs for unknown offers."""
    o = offers.distinct_hinted(
        offers.df.select(
            "prod_ofr_id", "prod_spec_id", "prod_ofr_tp_id", "is_bndl", F.col("st_id").alias("prod_ofr_st_id"),
        ),
        ["prod_ofr_id"],
    )
    return fact.join(o, "prod_ofr_id", "left")


def add_spec_flags(fact: DataFrame, prod_spec) -> DataFrame:
    """Billing, charging, installation and shipment flags of the offer's specification.

    ``prod_spec`` is a DataFrame or a ``SmallTable``; it is broadcast when proven small.
    """
    src = prod_spec.df if isinstance(prod_spec, SmallTable) else prod_spec
    s = hint_small(
        prod_spec,
        src.select(
            "prod_spec_id", "is_bill", "is_chrg", "is_inst_rqrd", "is_shpmt_rqrd",
            F.col("st_id").alias("prod_spec_st_id"),
        ).dropDuplicates(["prod_spec_id"])
    )
    return fact.join(s, "prod_spec_id", "left")


def add_service_spec(fact: DataFrame, bridge, srvc_spec: DataFrame) -> DataFrame:
    """Service specifications of the offer's specification, one row per active service.

    ``bridge`` is a DataFrame or a ``SmallTable``; the services are broadcast when it is proven small.
    """
    src = bridge.df if isinstance(bridge, SmallTable) else bridge
    names = srvc_spec.select(F.col("srvc_spec_id").alias("__srvc"), F.col("name").alias("srvc_spec_name")).dropDuplicates(["__srvc"])
    services = (
        src.where(F.col("is_actv") == 1)
        .select("prod_spec_id", "srvc_spec_id")
        .join(names, F.col("srvc_spec_id") == F.col("__srvc"), "left")
        .drop("__srvc")
    )
    return fact.join(hint_small(bridge, services), "prod_spec_id", "left")


def add_customer(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Party role, party and customer type of the line's customer; NULLs when not staged."""
    return fact.join(cust.select("cust_id", "party_role_id", "party_id", "cust_tp_id"), "cust_id", "left")


def add_by_key(fact: DataFrame, attrs: DataFrame, key: str) -> DataFrame:
    """Left join of per-key attributes on the shared key column."""
    return fact.join(attrs, key, "left")


def add_product(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Product category and plan (as ``prnt_prod_id``) from every product-summary row of the product."""
    s = summary.select("prod_id", "product_category", F.col("plan_prod_id").alias("prnt_prod_id"))
    return fact.join(s, "prod_id", "left")


def add_msisdn(fact: DataFrame, msisdn_history: DataFrame) -> DataFrame:
    """Current phone number by billing account and the plan, else the product itself."""
    m = msisdn_history.where(F.col("is_current_record") == 1).select(
        F.col("bill_acct_id").alias("__macct"), F.col("prod_id").alias("__mprod"), "msisdn_number"
    )
    cond = (F.col("cust_bill_acct_id") == F.col("__macct")) & (
        F.coalesce(F.col("prnt_prod_id"), F.col("prod_id")) == F.col("__mprod")
    )
    return fact.join(m, cond, "left").drop("__macct", "__mprod")


def add_provider(fact: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """``provider``: the order's broadband provider for broadband lines without a mobile provider."""
    use_bb = F.col("mobile_provider").isNull() & (F.col("product_category") == codes.broadband_category)
    return fact.withColumn("provider", F.when(use_bb, F.col("bb_provider")).otherwise(F.col("mobile_provider")))


def add_mnp_flag(fact: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """``is_mnp`` as text: '1' for broadband lines with a provider, else the order's value."""
    bb = F.col("provider").isNotNull() & (F.col("product_category") == codes.broadband_category)
    return fact.withColumn("is_mnp", F.when(bb, F.lit("1")).otherwise(F.col("order_is_mnp")))


def add_prices(fact: DataFrame, prices: DataFrame, keep_unpriced: bool = False) -> DataFrame:
    """One row per activation price row of the line's product; unpriced lines drop by default."""
    return fact.join(prices, "prod_id", "left" if keep_unpriced else "inner")


def plan_prices(fact: DataFrame) -> DataFrame:
    """Per parent product: the sum of its child rows' activation prices, NULL as 0, over the fact's rows."""
    return (
        fact.where(F.col("prnt_prod_id").isNotNull())
        .groupBy("prnt_prod_id")
        .agg(F.sum(F.coalesce(F.col("activation_prc1"), F.lit(0).cast("decimal(18,2)"))).alias("plan_prc"))
    )


def add_activation_price(fact: DataFrame) -> DataFrame:
    """``activation_prc``: the summed child prices for a bundle line without a price, else its own.

    Only the bundle lines without a price are joined to the sums. ``fact`` is
    read several times, so it should be a stored table.
    """
    pp = plan_prices(fact).withColumnRenamed("prnt_prod_id", "__plan")
    unpriced = F.col("activation_prc1").isNull() & F.coalesce(F.col("is_bndl") == 1, F.lit(False))
    bundles = fact.where(unpriced)
    summed = shared_join(bundles, pp, "prod_id", "__plan", heavy_keys(bundles, "prod_id"))
    summed = summed.withColumn("activation_prc", F.col("plan_prc").cast("decimal(28,2)")).drop("__plan", "plan_prc")
    own = fact.where(~unpriced).withColumn("activation_prc", F.col("activation_prc1").cast("decimal(28,2)"))
    return own.unionByName(summed)


def add_line_columns(attributes: DataFrame, items: DataFrame) -> DataFrame:
    """``attributes``, which has a row or more for some values of ``LINE_KEYS``, with all columns of the order lines that have these values."""
    named = attributes.withColumnsRenamed({k: f"__{k}" for k in LINE_KEYS})
    lines = items.withColumnsRenamed(ITEM_RENAMES)
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in LINE_KEYS]
    return lines.join(named, same, "inner").drop(*[f"__{k}" for k in LINE_KEYS])


# ---------------------------------------------------------------- the fact


def build_sales_fact(inp: PipelineInputs, summary: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """The sales fact without its load stamp, keeping ``activation_prc1`` and ``mobile_provider``.

    ``summary`` is the product summary (``plan_prod_id``, ``product_category``
    per ``prod_id``) of the same run. ``items`` are the order lines to build it
    for, by default all.
    """
    c = inp.codes
    char_vals = inp.table("cust_ord_char_val")
    prices = build_prices(inp.table("prod_prc"), inp.code_book, c)
    # Unpriced lines drop at the join to the prices; most of them need not be shuffled until then.
    items = priced_lines(inp.table("cust_ord_item") if items is None else items, prices)
    # Customers join first, while the rows are narrow.
    fact = add_customer(items.select(*LINE_KEYS).distinct(), inp.table("cust"))
    fact = sales_lines(fact, inp.table("cust_ord"), inp.table("bsn_inter"), c)
    # Order-level attributes, all keyed by cust_ord_id.
    fact = add_by_key(fact, build_referrals(char_vals, inp.code_book, c), "cust_ord_id")
    fact = add_by_key(fact, build_broadband_providers(char_vals, c), "cust_ord_id")
    fact = add_by_key(fact, build_order_mnp(char_vals, c).withColumnRenamed("is_mnp", "order_is_mnp"), "cust_ord_id")
    # Product-level attributes, keyed by prod_id.
    fact = add_product(fact, summary)
    fact = add_by_key(fact, build_condo_units(inp.table("prod"), inp.table("addr"), c), "prod_id")
    fact = add_prices(fact, prices)
    # Line-level attributes.
    fact = add_by_key(fact, build_item_providers(inp.optional("cust_ord_item_char_val"), c), KEY)
    fact = add_msisdn(fact, inp.optional("dwt_msisdn_change_hstr"))
    fact = add_mnp_flag(add_provider(fact, c), c)
    fact = with_delivery_status(add_line_columns(fact, items), c)
    # Broadcast lookups.
    fact = add_labels(fact, inp.code_book)
    fact = add_offer_spec(fact, inp.offers)
    fact = add_spec_flags(fact, inp.small("prod_spec"))
    fact = add_service_spec(fact, inp.small("prod_spec_srvc_spec"), inp.optional("srvc_spec"))
    # The plan price sums over the fact and is joined back to it: store the fact once.
    fact = add_activation_price(materialize(fact, "sales_fact"))
    return fact.select(*FACT_COLUMNS)


def _fact_columns() -> list[str]:
    items = [ITEM_RENAMES.get(c, c) for c in CORE["cust_ord_item"].fieldNames() if c != "cust_ord_id"]
    return (
        ORDER_COLUMNS + items + INTERACTION_COLUMNS + LABEL_COLUMNS
        + ["prod_spec_id", "prod_ofr_tp_id", "is_bndl", "prod_ofr_st_id",
           "is_bill", "is_chrg", "is_inst_rqrd", "is_shpmt_rqrd", "prod_spec_st_id",
           "srvc_spec_id", "srvc_spec_name", "party_role_id", "party_id", "cust_tp_id",
           "gnl_char_id", "refer_val", "refer_shrt_code",
           "mnp_provider", "mobile_provider", "mnp_new_provider",
           "product_category", "prnt_prod_id", "msisdn_number", "provider", "is_mnp",
           "condo_unit_id", "activation_prc1", "prc_chrg_tp_name", "activation_prc"]
    )


FACT_COLUMNS = _fact_columns()
BASE_COLUMNS = FACT_COLUMNS[: FACT_COLUMNS.index("bi_sale_cnl_id") + 1]


def loadable(fact: DataFrame) -> DataFrame:
    """The fact as the warehouse keeps it: without the working price and provider columns."""
    return fact.drop(*WORK_COLUMNS)


def dropped_lines(inp: PipelineInputs) -> DataFrame:
    """Every staged order line that the fact leaves out, with the first ``reason`` that applies.

    Orders and interactions are first reduced to what the fact asks of them,
    a row per id, so each staged line is judged once. A line without a reason
    is in the fact.
    """
    c = inp.codes

    def known(df: DataFrame, id_col: str, code_set: str) -> DataFrame:
        return exists_flag(df, id_col, inp.code_book.codes(code_set), "code_id", f"known_{id_col}")

    orders = inp.table("cust_ord").select("cust_ord_id", "ord_st_id", "bsn_flow_spec_id")
    orders = known(known(orders, "ord_st_id", C.ORD_ST), "bsn_flow_spec_id", C.BSN_FLOW_SPEC)
    orders = orders.groupBy("cust_ord_id").agg(F.max(F.col("known_ord_st_id") * F.col("known_bsn_flow_spec_id")).alias("order_coded"))
    talks = inp.table("bsn_inter").select("bsn_inter_id", "bsn_inter_spec_id", "bsn_inter_st_id")
    talks = known(known(talks, "bsn_inter_spec_id", C.BSN_INTER_SPEC), "bsn_inter_st_id", C.BSN_INTER_ST)
    sale = flag(F.col("bsn_inter_spec_id").isin(list(c.sales_interaction_specs)))
    coded = sale * F.col("known_bsn_inter_spec_id") * F.col("known_bsn_inter_st_id")
    talks = talks.groupBy("bsn_inter_id").agg(F.max(sale).alias("is_sale"), F.max(coded).alias("sale_coded"))
    prices = inp.table("prod_prc").where(F.col("prc_chrg_tp_id").isin(list(c.activation_charge_types)))
    lines = inp.table("cust_ord_item").select(KEY, "cust_ord_id", "bsn_inter_id", "prod_id", "ord_item_actn_tp_id", "ord_item_st_id")
    lines = known(known(lines, "ord_item_actn_tp_id", C.ORD_ITEM_ACTN_TP), "ord_item_st_id", C.ORD_ITEM_ST)
    heavy = heavy_keys(inp.table("cust_ord_item"), "prod_id")
    lines = exists_flag(lines, "prod_id", prices, "prod_id", "is_priced", heavy)
    lines = lines.join(orders, "cust_ord_id", "left").join(talks, "bsn_inter_id", "left")
    all_coded = F.col("order_coded") * F.col("sale_coded") * F.col("known_ord_item_actn_tp_id") * F.col("known_ord_item_st_id")
    reason = (
        F.when(F.col("order_coded").isNull(), "no order")
        .when(F.col("is_sale").isNull(), "no interaction")
        .when(F.col("is_sale") == 0, "not a sale")
        .when(all_coded == 0, "unknown code")
        .when(F.col("is_priced") == 0, "no price")
    )
    lines = lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return lines.select(KEY, "cust_ord_id", "bsn_inter_id", "prod_id", "reason")


def run_dropped_lines(inp: PipelineInputs, warehouse: Warehouse, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Writes this run's dropped lines to the ``dwf_sales_dropped`` table; returns them."""
    dropped = warehouse.landing("dwf_sales_dropped")
    dropped.append(dropped_lines(inp), run_tag(run_ts))
    return dropped.read_run(run_tag(run_ts))


def run_sales_job(inp: PipelineInputs, warehouse: Warehouse, summary: DataFrame, run_ts=DEFAULT_RUN_TS) -> dict:
    """The nightly sales load; returns the written tables.

    The stamped fact is computed once, as this run's rows of ``dwf_pre_sales``;
    the current-state upsert of ``dwf_sales`` by ``cust_ord_item_id`` (all of a
    line's rows replaced together) reads them back from there, and
    ``dwf_hstr_sales`` is versioned from the same rows on
    ``coi_udate``, else ``coi_cdate``, without ``etl_date``.
    """
    return load_sales_fact(loadable(build_sales_fact(inp, summary)), warehouse, run_ts)


def load_sales_fact(fact: DataFrame, warehouse: Warehouse, run_ts) -> dict:
    """Loads all rows of some order lines into the landing, current-state and history tables; returns these."""
    tag = run_tag(run_ts)
    target = warehouse.table("dwf_sales", KEY)
    load.require_columns(target.read(), fact)
    landing = warehouse.landing("dwf_pre_sales")
    landing.append(load.upsert(None, fact, [KEY], run_ts), tag)
    batch = landing.read_run(tag)
    current = load.load_current(target, batch, run_ts)
    snapshot = batch.drop(load.ETL_DATE)
    history = load.load_history(warehouse.table("dwf_hstr_sales", KEY), snapshot, "coi_udate", "coi_cdate", run_ts)
    return {"dwf_pre_sales": landing.read(), "dwf_sales": current, "dwf_hstr_sales": history}


# ---------------------------------------------------------------- reports over a staging folder


def _summary(inp: PipelineInputs, run_ts) -> DataFrame:
    return ProductStages(inp, run_ts).summary()


def sales_base(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return build_sales_base(inp.table("cust_ord_item"), inp.table("cust_ord"), inp.table("bsn_inter"), inp.codes)


def sales_decode(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    base = build_sales_base(inp.table("cust_ord_item"), inp.table("cust_ord"), inp.table("bsn_inter"), inp.codes)
    return add_labels(base, inp.code_book).select(*BASE_COLUMNS, *LABEL_COLUMNS)


def sales_offer_spec(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    items = inp.table("cust_ord_item").select(KEY, "prod_ofr_id")
    return add_offer_spec(items, inp.offers).select(KEY, "prod_ofr_id", "prod_spec_id", "prod_ofr_tp_id", "is_bndl", "prod_ofr_st_id")


def sales_service_spec(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    items = add_offer_spec(inp.table("cust_ord_item").select(KEY, "prod_ofr_id"), inp.offers)
    out = add_service_spec(items, inp.small("prod_spec_srvc_spec"), inp.optional("srvc_spec"))
    return out.select(KEY, "prod_spec_id", "srvc_spec_id", "srvc_spec_name")


def sales_customer(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    items = inp.table("cust_ord_item").select(KEY, "cust_id")
    return add_customer(items, inp.table("cust")).select(KEY, "cust_id", "party_role_id", "party_id", "cust_tp_id")


def sales_referral(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return build_referrals(inp.table("cust_ord_char_val"), inp.code_book, inp.codes)


def sales_item_providers(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    items = inp.table("cust_ord_item").select(KEY)
    return add_by_key(items, build_item_providers(inp.optional("cust_ord_item_char_val"), inp.codes), KEY)


def sales_broadband_provider(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return build_broadband_providers(inp.table("cust_ord_char_val"), inp.codes)


def sales_order_mnp(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return build_order_mnp(inp.table("cust_ord_char_val"), inp.codes)


def order_attribute_pivot(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return build_order_attributes(inp.table("cust_ord_char_val"), inp.codes)


def _lines_with_product(inp: PipelineInputs, run_ts) -> DataFrame:
    items = inp.table("cust_ord_item").select(KEY, "cust_ord_id", "prod_id", "cust_bill_acct_id")
    return add_product(items, _summary(inp, run_ts))


def sales_product(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return _lines_with_product(inp, run_ts).select(KEY, "prod_id", "product_category", "prnt_prod_id")


def sales_msisdn(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    inp = inputs(spark, staging_dir)
    out = add_msisdn(_lines_with_product(inp, run_ts), inp.optional("dwt_msisdn_change_hstr"))
    return out.select(KEY, "cust_bill_acct_id", "prod_id", "prnt_prod_id", "msisdn_number")


def _lines_with_provider(inp: PipelineInputs, run_ts) -> DataFrame:
    lines = _lines_with_product(inp, run_ts)
    lines = add_by_key(lines, build_broadband_providers(inp.table("cust_ord_char_val"), inp.codes), "cust_ord_id")
    lines = add_by_key(lines, build_item_providers(inp.optional("cust_ord_item_char_val"), inp.codes), KEY)
    return add_provider(lines, inp.codes)


def sales_provider(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return _lines_with_provider(inp, run_ts).select(KEY, "cust_ord_id", "prod_id", "product_category", "provider")


def sales_mnp_flag(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    inp = inputs(spark, staging_dir)
    lines = _lines_with_provider(inp, run_ts)
    mnp = build_order_mnp(inp.table("cust_ord_char_val"), inp.codes).withColumnRenamed("is_mnp", "order_is_mnp")
    lines = add_mnp_flag(add_by_key(lines, mnp, "cust_ord_id"), inp.codes)
    return lines.select(KEY, "cust_ord_id", "prod_id", "product_category", "provider", "is_mnp")


def sales_condo_unit(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return build_condo_units(inp.table("prod"), inp.table("addr"), inp.codes)


def sales_prices(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    items = inp.table("cust_ord_item").select(KEY, "prod_id")
    out = add_prices(items, build_prices(inp.table("prod_prc"), inp.code_book, inp.codes))
    return out.select(KEY, "prod_id", "activation_prc1", "prc_chrg_tp_name")


def sales_fact(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The whole sales fact, with the working price and provider columns."""
    inp = inputs(spark, staging_dir)
    return build_sales_fact(inp, _summary(inp, run_ts))


def sales_plan_price(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return plan_prices(sales_fact(spark, staging_dir, run_ts)).select("prnt_prod_id", F.col("plan_prc").cast("decimal(28,2)"))


def sales_activation_price(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return sales_fact(spark, staging_dir, run_ts).select(KEY, "prod_id", "is_bndl", "activation_prc1", "activation_prc")


def sales_fact_job(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Runs the sales load into an empty warehouse in the shared checkpoint folder; returns its current-state table."""
    inp = inputs(spark, staging_dir)
    return run_sales_job(inp, Warehouse.fresh(spark), _summary(inp, run_ts), run_ts)["dwf_sales"]


def sales_dropped_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Writes the order lines that the sales fact leaves out to a quarantine table and returns them."""
    return run_dropped_lines(inputs(spark, staging_dir), Warehouse.fresh(spark))
