"""Product summary: every live product with the plan it belongs to.

A billing account normally carries one plan; some carry a chain of
reactivated plans, some duplicated original plans. The summary resolves the
plans each account keeps, gives add-on products the plan they hang off
(their parent, a related product's plan, or the account plan whose validity
span holds their creation time) and decorates each product with status,
category and the plan's offer.

With ``n`` clean plans on an account, ``o`` of them original (no
``trans_prod_id``):

============== ==================== ===========================================
class          test                 plans kept
============== ==================== ===========================================
single         n = 1                the plan
chain          n > 1, o <= 1        all
dup_reactivated o > 1, n > o        every reactivated plan and the best original
dup_plain      o > 1, n = o         the best original
============== ==================== ===========================================

"Best" is the lowest priority decoded from the status, an unmapped status
(NULL priority) first, ties broken by the lowest ``prod_id``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import decode_values, timestamp_ntz, typed_null
from dimsmith.operators import load
from dimsmith.operators.lookup import CodeBook, SmallTable, hint_small
from dimsmith.operators.reshape import interval_join, next_in_order, pivot_max
from dimsmith.plans import codes as C
from dimsmith.plans.context import DEFAULT_RUN_TS, PipelineInputs, inputs
from dimsmith.sources.sinks import Warehouse, run_tag

KEY = "prod_id"
CLEAN_PLAN_COLUMNS = [
    "prod_id", "prod_ofr_id", "bill_acct_id", "trans_prod_id", "st_id", "cdate", "udate", "name",
    "etl_date", "frst_actv_date", "prod_actv_date", "edate",
]
PRODUCT_COLUMNS = [
    "prod_id", "bill_acct_id", "trans_prod_id", "st_id", "prod_ofr_id", "plan_prod_id", "cdate",
    "udate", "name", "etl_date", "frst_actv_date", "prod_actv_date", "edate",
]
SUMMARY_COLUMNS = [
    "prod_id", "bill_acct_id", "prod_ofr_id", "trans_prod_id", "prod_st_id", "prod_cdate",
    "prod_udate", "frst_actv_date", "prod_actv_date", "edate", "plan_prod_id", "plan_prod_ofr_id",
    "is_plan", "prod_status", "product_category",
]
# Whole product rows that a task compares to find repeated ones.
ROWS_AT_ONCE = 500_000
ENRICHED_COLUMNS = ["prod_name_en", "prod_name_fr", "srvc_spec_id", "rsrc_spec_id"]


# ---------------------------------------------------------------- plans


def live_products(prod: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """Products whose status is set and not one of the excluded statuses."""
    return prod.where(F.col("st_id").isNotNull() & ~F.col("st_id").isin(list(codes.excluded_product_statuses)))


def build_clean_plans(prod: DataFrame, offers: SmallTable, codes=C.DEFAULT_CODES) -> DataFrame:
    """Live products on plan offers, with ``decoded_st_id`` priority; unknown offers drop."""
    plan_offers = offers.distinct_hinted(offers.df.where(F.col("is_quote_tmplt") == 1).select("prod_ofr_id"))
    plans = live_products(prod, codes).join(plan_offers, "prod_ofr_id", "inner")
    return plans.select(
        *CLEAN_PLAN_COLUMNS,
        decode_values(F.col("st_id"), codes.plan_priority).cast("int").alias("decoded_st_id"),
    )


def build_account_classes(plans: DataFrame) -> DataFrame:
    """Per billing account: plan counts, class and best original plan.

    One grouped aggregate, combined map-side, so an account with a huge
    number of plans costs no more than many small ones.
    """
    original = F.col("trans_prod_id").isNull()
    best_key = F.struct(
        F.col("decoded_st_id").isNotNull().cast("int").alias("has_priority"),
        F.col("decoded_st_id").alias("priority"),
        F.col("prod_id").alias("prod_id"),
    )
    acct = (
        plans.where(F.col("bill_acct_id").isNotNull())
        .groupBy("bill_acct_id")
        .agg(
            F.count(F.lit(1)).alias("n_plans"),
            F.count(F.when(original, F.lit(1))).alias("n_orig"),
            F.min(F.when(original, best_key)).alias("__best"),
        )
    )
    account_class = (
        F.when(F.col("n_plans") == 1, "single")
        .when(F.col("n_orig") <= 1, "chain")
        .when(F.col("n_plans") > F.col("n_orig"), "dup_reactivated")
        .otherwise("dup_plain")
    )
    return acct.select(
        "bill_acct_id", "n_plans", "n_orig", account_class.alias("account_class"),
        F.col("__best.prod_id").alias("best_orig_prod_id"),
    )


def _classified(plans: DataFrame, accounts: DataFrame) -> DataFrame:
    return plans.join(accounts.select("bill_acct_id", "account_class", "best_orig_prod_id"), "bill_acct_id", "inner")


def _is_best(df: DataFrame):
    return F.col("prod_id") == F.col("best_orig_prod_id")


def reactivated_survivors(plans: DataFrame, accounts: DataFrame) -> DataFrame:
    """On ``dup_reactivated`` accounts: every reactivated plan and the best original."""
    c = _classified(plans, accounts).where(F.col("account_class") == "dup_reactivated")
    return c.where(F.col("trans_prod_id").isNotNull() | _is_best(c)).select(*CLEAN_PLAN_COLUMNS, "decoded_st_id")


def duplicate_survivors(plans: DataFrame, accounts: DataFrame) -> DataFrame:
    """On ``dup_plain`` accounts: the best original plan only."""
    c = _classified(plans, accounts).where(F.col("account_class") == "dup_plain")
    return c.where(_is_best(c)).select(*CLEAN_PLAN_COLUMNS, "decoded_st_id")


def resolve_plans(plans: DataFrame, accounts: DataFrame) -> DataFrame:
    """All plans of single and chain accounts plus the survivors of duplicated accounts.

    One join of plans to their account class; plans with a NULL account drop.
    ``plan_prod_id`` is NULL: a plan is its own plan.
    """
    c = _classified(plans, accounts)
    cls = F.col("account_class")
    keep = (
        cls.isin("single", "chain")
        | ((cls == "dup_reactivated") & F.col("trans_prod_id").isNotNull())
        | (cls.isin("dup_reactivated", "dup_plain") & _is_best(c))
    )
    return c.where(keep).select(*CLEAN_PLAN_COLUMNS, typed_null("bigint").alias("plan_prod_id"))


def plan_spans(plans: DataFrame, accounts: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Validity span of each plan on single and chain accounts.

    Start is ``frst_actv_date`` for an original plan, else ``prod_actv_date``.
    Finish is the ``prod_actv_date`` of the account's next plan in ``prod_id``
    order, or ``run_ts`` when there is none or it is NULL. Spans are kept as
    computed, even when they overlap or run backwards.
    """
    c = _classified(plans, accounts).where(F.col("account_class").isin("single", "chain"))
    c = next_in_order(c, "bill_acct_id", "prod_id", "prod_actv_date", "__next_actv")
    return c.select(
        "prod_id",
        "bill_acct_id",
        F.when(F.col("trans_prod_id").isNull(), F.col("frst_actv_date"))
        .otherwise(F.col("prod_actv_date"))
        .alias("start_date_plan"),
        F.coalesce(F.col("__next_actv"), timestamp_ntz(run_ts)).alias("finish_date_plan"),
    )


# ---------------------------------------------------------------- add-ons


def _addon_offers(offers: SmallTable, codes) -> DataFrame:
    """Offers that are neither plans nor SIM-card orders."""
    return offers.distinct_hinted(
        offers.df.where(
            ~F.col("prod_ofr_id").isin(list(codes.sim_offers))
            & (F.coalesce(F.col("is_quote_tmplt"), F.lit(0)) == 0)
        ).select("prod_ofr_id")
    )


def products_with_parent(prod: DataFrame, offers: SmallTable, codes=C.DEFAULT_CODES) -> DataFrame:
    """Live add-ons that name a parent plan, which becomes their plan."""
    p = live_products(prod, codes).where(F.col("prnt_prod_id").isNotNull())
    p = p.join(_addon_offers(offers, codes), "prod_ofr_id", "inner")
    return p.withColumn("plan_prod_id", F.col("prnt_prod_id")).select(*PRODUCT_COLUMNS)


def inherit_plan(
    products: DataFrame, relations: DataFrame, with_parent: DataFrame, codes=C.DEFAULT_CODES
) -> DataFrame:
    """Orphans take the plan of their related product (``prod_id1`` of a relation with ``prod_id2``).

    Orphans are the ``products`` without a plan that aren't SIM-card orders;
    others pass as they are. One hop only: the related product must itself be
    a parented add-on. An orphan with several relations gives a row per relation.
    """
    is_orphan = F.col("plan_prod_id").isNull() & ~F.col("prod_ofr_id").isin(list(codes.sim_offers))
    rel = relations.select(F.col("prod_id1").alias("__related"), F.col("prod_id2").alias("__orphan"))
    parent_plans = with_parent.select(F.col("prod_id").alias("__rel_prod"), F.col("plan_prod_id").alias("__rel_plan"))
    out = products.join(rel, is_orphan & (F.col("prod_id") == F.col("__orphan")), "left")
    out = out.join(parent_plans, F.col("__related") == F.col("__rel_prod"), "left")
    return out.withColumn("plan_prod_id", F.coalesce("plan_prod_id", "__rel_plan")).select(*PRODUCT_COLUMNS)


def orphan_products(
    prod: DataFrame,
    offers: SmallTable,
    codes=C.DEFAULT_CODES,
    relations: DataFrame | None = None,
    with_parent: DataFrame | None = None,
) -> DataFrame:
    """Live add-ons without a parent plan; with ``relations`` they inherit a related product's plan."""
    p = live_products(prod, codes).where(F.col("prnt_prod_id").isNull())
    p = p.join(_addon_offers(offers, codes), "prod_ofr_id", "inner")
    p = p.withColumn("plan_prod_id", typed_null("bigint")).select(*PRODUCT_COLUMNS)
    if relations is None:
        return p
    return inherit_plan(p, relations, with_parent if with_parent is not None else products_with_parent(prod, offers, codes), codes)


def sim_orders(prod: DataFrame, offers: SmallTable, codes=C.DEFAULT_CODES) -> DataFrame:
    """Live SIM-card order products on staged offers, with their parent as plan."""
    sim = offers.distinct_hinted(offers.df.where(F.col("prod_ofr_id").isin(list(codes.sim_offers))).select("prod_ofr_id"))
    p = live_products(prod, codes).join(sim, "prod_ofr_id", "inner")
    return p.withColumn("plan_prod_id", F.col("prnt_prod_id")).select(*PRODUCT_COLUMNS)


def addon_products(prod: DataFrame, offers: SmallTable, codes=C.DEFAULT_CODES) -> DataFrame:
    """Live add-ons with and without a parent and live SIM-card orders, in one pass; the parent, if any, is their plan."""
    is_sim = F.col("prod_ofr_id").isin(list(codes.sim_offers))
    not_plan = F.coalesce(F.col("is_quote_tmplt"), F.lit(0)) == 0
    wanted = offers.distinct_hinted(offers.df.where(is_sim | not_plan).select("prod_ofr_id"))
    p = live_products(prod, codes).join(wanted, "prod_ofr_id", "inner")
    return p.withColumn("plan_prod_id", F.col("prnt_prod_id")).select(*PRODUCT_COLUMNS)


def total_products(resolved: DataFrame, addons: DataFrame, rows: int = 0) -> DataFrame:
    """Set union of resolved plans and other products, aligned by name; a product exported twice counts once.

    ``rows`` is about how many there are. If they are many, they are dealt out by
    product to as many tasks as it takes before repeated ones are looked for, so
    that a task's memory doesn't grow with the export.
    """
    total = resolved.select(*PRODUCT_COLUMNS).unionByName(addons)
    if rows > ROWS_AT_ONCE:
        tasks = max(-(-rows // ROWS_AT_ONCE), int(total.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        total = total.repartition(tasks, KEY)
    return total.distinct()


def _with_candidate_flag(total: DataFrame, offers: SmallTable, codes) -> DataFrame:
    """Marks the products that still need a plan by time span.

    A candidate has no plan, is not a SIM-card order and sits on a staged
    offer that is not a plan offer (NULL ``is_quote_tmplt`` counts as 0).
    """
    not_plan = offers.distinct_hinted(
        offers.df.select(
            F.col("prod_ofr_id").alias("__ofr"),
            (F.coalesce(F.col("is_quote_tmplt"), F.lit(0)) != 1).alias("__not_plan"),
        ),
        ["__ofr"],
    )
    t = total.join(not_plan, F.col("prod_ofr_id") == F.col("__ofr"), "left")
    is_candidate = (
        F.col("plan_prod_id").isNull()
        & ~F.col("prod_ofr_id").isin(list(codes.sim_offers))
        & F.coalesce(F.col("__not_plan"), F.lit(False))
    )
    return t.withColumn("__candidate", is_candidate).drop("__ofr", "__not_plan")


def _span_columns(spans: DataFrame) -> DataFrame:
    return spans.select(
        F.col("bill_acct_id").alias("__span_acct"),
        F.col("start_date_plan").alias("__start"),
        F.col("finish_date_plan").alias("__finish"),
        F.col("prod_id").alias("__span_plan"),
    )


def assign_by_span(candidates: DataFrame, spans: DataFrame) -> DataFrame:
    """Each candidate with the plan of every account span that holds its ``cdate``.

    A candidate without a match, NULL account included, keeps one row with a
    NULL plan; overlapping spans give several rows.
    """
    joined = interval_join(
        candidates.drop("plan_prod_id"), _span_columns(spans), "bill_acct_id", "__span_acct", "cdate", "__start", "__finish"
    )
    return joined.withColumn("plan_prod_id", F.col("__span_plan")).select(*PRODUCT_COLUMNS)


def assigned_plans(total: DataFrame, offers: SmallTable, spans: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """``(prod_id, plan_prod_id)`` for every candidate: its plans by time span, or one NULL."""
    flagged = _with_candidate_flag(total, offers, codes)
    candidates = flagged.where(F.col("__candidate")).drop("__candidate")
    return assign_by_span(candidates, spans).select("prod_id", "plan_prod_id")


def merge_plans(
    total: DataFrame, offers: SmallTable, spans: DataFrame, plans: DataFrame, codes=C.DEFAULT_CODES
) -> DataFrame:
    """Every summary product with its final plan and that plan's offer.

    Products that already have a plan keep it; candidates take their span
    plans. All products pass one left interval join to the spans whose
    condition includes the candidate flag, so the product set is read once.
    ``plan_prod_ofr_id`` is the offer of the clean plan (on any account)
    whose ``prod_id`` is the plan; a NULL plan matches nothing, so product 0
    is an ordinary key.
    """
    flagged = _with_candidate_flag(total, offers, codes)
    joined = interval_join(
        flagged, _span_columns(spans), "bill_acct_id", "__span_acct", "cdate", "__start", "__finish",
        point_filter=F.col("__candidate"),
    )
    merged = joined.withColumn(
        "plan_prod_id", F.when(F.col("__candidate"), F.col("__span_plan")).otherwise(F.col("plan_prod_id"))
    ).select(*PRODUCT_COLUMNS)
    plan_offer = plans.select(F.col("prod_id").alias("__plan"), F.col("prod_ofr_id").alias("plan_prod_ofr_id"))
    return merged.join(plan_offer, F.col("plan_prod_id") == F.col("__plan"), "left").drop("__plan")


# ---------------------------------------------------------------- decorations


def add_status(df: DataFrame, code_book: CodeBook, status_col: str = "st_id") -> DataFrame:
    """``prod_status``: the status name; NULL for a NULL or unmapped status, row kept."""
    return code_book.decode(df, status_col, C.GNL_ST, {"name": "prod_status"}, "left")


def add_category(df: DataFrame, cust_acct: DataFrame, code_book: CodeBook, codes=C.DEFAULT_CODES) -> DataFrame:
    """``product_category``: short code of the billing account's subtype.

    NULL when the account is missing, not a billing account, or its subtype
    is NULL or unmapped.
    """
    billing = cust_acct.where(F.col("acct_tp_id") == codes.billing_account_type).select(
        F.col("cust_acct_id").alias("__acct"), F.col("acct_sub_tp_id").alias("__sub_tp")
    )
    out = df.join(billing, F.col("bill_acct_id") == F.col("__acct"), "left")
    out = code_book.decode(out, "__sub_tp", C.CUST_ACCT_SUB_TP, {"shrt_code": "product_category"}, "left")
    return out.drop("__acct", "__sub_tp")


def add_localized_names(df: DataFrame, translations, offers: SmallTable, codes=C.DEFAULT_CODES) -> DataFrame:
    """``prod_name_<lang>`` from the greatest offer translation, else the product's name; ``is_plan``.

    ``translations`` (a DataFrame or ``SmallTable``) has a row per offer and
    language, so its pivot is broadcast when proven small. Repeated rows are
    dropped before the pivot, which has to sort texts.
    """
    langs = [(f"__name_{suffix}", code) for suffix, code in codes.languages]
    src = translations.df if isinstance(translations, SmallTable) else translations
    names = hint_small(translations, pivot_max(src.select("prod_ofr_id", "lang", "name").distinct(), "prod_ofr_id", "lang", "name", langs))
    out = df.join(names.withColumnRenamed("prod_ofr_id", "__tr_ofr"), F.col("prod_ofr_id") == F.col("__tr_ofr"), "left")
    out = add_is_plan(out, offers)
    out = out.withColumns(
        {f"prod_name_{suffix}": F.coalesce(F.col(f"__name_{suffix}"), F.col("name")) for suffix, _ in codes.languages}
    )
    return out.drop("__tr_ofr", *[n for n, _ in langs])


def add_is_plan(df: DataFrame, offers: SmallTable) -> DataFrame:
    """``is_plan``: the offer's ``is_quote_tmplt``, NULL (or no offer) as 0."""
    flags = offers.distinct_hinted(
        offers.df.select(F.col("prod_ofr_id").alias("__plan_ofr"), F.col("is_quote_tmplt").alias("__is_plan")),
        ["__plan_ofr"],
    )
    out = df.join(flags, F.col("prod_ofr_id") == F.col("__plan_ofr"), "left")
    return out.withColumn("is_plan", F.coalesce(F.col("__is_plan"), F.lit(0))).drop("__plan_ofr", "__is_plan")


def build_specs(prod_srvc: DataFrame, srvc: DataFrame, prod_rsrc: DataFrame, rsrc: DataFrame) -> DataFrame:
    """Service and resource specification ids per product, one row per service and resource pair."""
    services = prod_srvc.join(srvc, "srvc_id", "inner").select(F.col("prod_id").alias("__ps"), "srvc_spec_id")
    resources = prod_rsrc.join(rsrc, "rsrc_id", "inner").select(F.col("prod_id").alias("__pr"), "rsrc_spec_id")
    pairs = services.join(resources, F.col("__ps") == F.col("__pr"), "full")
    return pairs.select(F.coalesce("__ps", "__pr").alias("prod_id"), "srvc_spec_id", "rsrc_spec_id")


def add_specs(df: DataFrame, specs: DataFrame) -> DataFrame:
    return df.join(specs, KEY, "left")


# ---------------------------------------------------------------- the summary


class ProductStages:
    """The product stages of one export, each built on first use and shared."""

    def __init__(self, inp: PipelineInputs, run_ts=DEFAULT_RUN_TS):
        self.inp = inp
        self.run_ts = run_ts

    @cached_property
    def prod(self) -> DataFrame:
        return self.inp.table("prod")

    @cached_property
    def plans(self) -> DataFrame:
        return build_clean_plans(self.prod, self.inp.offers, self.inp.codes)

    @cached_property
    def accounts(self) -> DataFrame:
        return build_account_classes(self.plans)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve_plans(self.plans, self.accounts)

    @cached_property
    def with_parent(self) -> DataFrame:
        return products_with_parent(self.prod, self.inp.offers, self.inp.codes)

    @cached_property
    def orphans(self) -> DataFrame:
        relations = self.inp.optional("prod_rel")
        return orphan_products(self.prod, self.inp.offers, self.inp.codes, relations, self.with_parent)

    @cached_property
    def sims(self) -> DataFrame:
        return sim_orders(self.prod, self.inp.offers, self.inp.codes)

    @cached_property
    def total(self) -> DataFrame:
        addons = addon_products(self.prod, self.inp.offers, self.inp.codes)
        addons = inherit_plan(addons, self.inp.optional("prod_rel"), self.with_parent, self.inp.codes)
        return total_products(self.resolved, addons, self.prod.count())

    @cached_property
    def spans(self) -> DataFrame:
        return plan_spans(self.plans, self.accounts, self.run_ts)

    @cached_property
    def merged(self) -> DataFrame:
        return merge_plans(self.total, self.inp.offers, self.spans, self.plans, self.inp.codes)

    def names_and_specs(self) -> DataFrame:
        """Every product of the summary with its English and French names, one row for each service and resource pair."""
        inp = self.inp
        named = add_localized_names(self.total, inp.small("prod_ofr_lang"), inp.offers, inp.codes)
        specs = build_specs(inp.optional("prod_srvc"), inp.optional("srvc"), inp.optional("prod_rsrc"), inp.optional("rsrc"))
        return add_specs(named, specs).select(KEY, "prod_name_en", "prod_name_fr", "srvc_spec_id", "rsrc_spec_id")

    def summary(self, enrich: bool = False) -> DataFrame:
        """The product summary without its load stamp."""
        inp = self.inp
        s = add_is_plan(self.merged, inp.offers)
        s = add_status(s, inp.code_book)
        s = add_category(s, inp.table("cust_acct"), inp.code_book, inp.codes)
        s = s.withColumnsRenamed({"st_id": "prod_st_id", "cdate": "prod_cdate", "udate": "prod_udate"})
        cols = list(SUMMARY_COLUMNS)
        if enrich:
            s = add_localized_names(s.drop("is_plan"), inp.small("prod_ofr_lang"), inp.offers, inp.codes)
            s = add_specs(
                s,
                build_specs(inp.optional("prod_srvc"), inp.optional("srvc"), inp.optional("prod_rsrc"), inp.optional("rsrc")),
            )
            cols += ENRICHED_COLUMNS
        return s.select(*cols)


def run_product_job(inp: PipelineInputs, warehouse: Warehouse, run_ts=DEFAULT_RUN_TS, enrich: bool = False) -> dict:
    """The nightly product load; returns the written tables.

    Appends the stamped summary to ``dwt_pre_prod_summary`` and upserts
    ``dwt_prod_summary`` by ``prod_id``, all of a key's rows replaced
    together. Writes go to new locations; a rerun with the same ``run_ts``
    leaves both tables as one run would.
    """
    tag = run_tag(run_ts)
    summary = load.upsert(None, ProductStages(inp, run_ts).summary(enrich), [KEY], run_ts)
    landing = warehouse.landing("dwt_pre_prod_summary")
    current = warehouse.table("dwt_prod_summary", KEY)
    load.require_columns(current.read(), summary)
    landing.append(summary, tag)
    batch = landing.read_run(tag)
    return {"dwt_prod_summary": load.load_current(current, batch, run_ts), "dwt_pre_prod_summary": landing.read()}


# ---------------------------------------------------------------- reports over a staging folder


def _stages(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> ProductStages:
    return ProductStages(inputs(spark, staging_dir), run_ts)


def product_clean_plans(spark: SparkSession, staging_dir: str) -> DataFrame:
    return _stages(spark, staging_dir).plans


def product_classify_accounts(spark: SparkSession, staging_dir: str) -> DataFrame:
    return _stages(spark, staging_dir).accounts.drop("best_orig_prod_id")


def product_reactivated_survivors(spark: SparkSession, staging_dir: str) -> DataFrame:
    st = _stages(spark, staging_dir)
    return reactivated_survivors(st.plans, st.accounts)


def product_duplicate_survivors(spark: SparkSession, staging_dir: str) -> DataFrame:
    st = _stages(spark, staging_dir)
    return duplicate_survivors(st.plans, st.accounts)


def product_resolve_plans(spark: SparkSession, staging_dir: str) -> DataFrame:
    return _stages(spark, staging_dir).resolved


def product_with_parent(spark: SparkSession, staging_dir: str) -> DataFrame:
    return _stages(spark, staging_dir).with_parent


def product_orphans(spark: SparkSession, staging_dir: str) -> DataFrame:
    return _stages(spark, staging_dir).orphans


def product_inherit_plan(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Orphans with the plan inherited through the product relation table (NULL without one)."""
    return _stages(spark, staging_dir).orphans.select("prod_id", "plan_prod_id")


def product_sim_orders(spark: SparkSession, staging_dir: str) -> DataFrame:
    return _stages(spark, staging_dir).sims


def product_total(spark: SparkSession, staging_dir: str) -> DataFrame:
    return _stages(spark, staging_dir).total


def product_plan_spans(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return _stages(spark, staging_dir, run_ts).spans


def product_assign_plan(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    st = _stages(spark, staging_dir, run_ts)
    return assigned_plans(st.total, st.inp.offers, st.spans, st.inp.codes)


def product_merge_plan(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return _stages(spark, staging_dir, run_ts).merged


def product_localize(spark: SparkSession, staging_dir: str) -> DataFrame:
    """English and French names and ``is_plan`` for every product."""
    inp = inputs(spark, staging_dir)
    prods = inp.table("prod").select("prod_id", "prod_ofr_id", "name")
    out = add_localized_names(prods, inp.small("prod_ofr_lang"), inp.offers, inp.codes)
    return out.select("prod_id", "prod_ofr_id", "prod_name_en", "prod_name_fr", "is_plan")


def product_status(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return add_status(inp.table("prod").select("prod_id", "st_id"), inp.code_book).select("prod_id", "prod_status")


def product_category(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    prods = inp.table("prod").select("prod_id", "bill_acct_id")
    return add_category(prods, inp.table("cust_acct"), inp.code_book, inp.codes).select("prod_id", "product_category")


def product_specs(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    specs = build_specs(inp.optional("prod_srvc"), inp.optional("srvc"), inp.optional("prod_rsrc"), inp.optional("rsrc"))
    return add_specs(inp.table("prod").select("prod_id"), specs)


def product_summary_job(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Runs the product load into an empty warehouse in the shared checkpoint folder; returns its current-state table."""
    return run_product_job(inputs(spark, staging_dir), Warehouse.fresh(spark), run_ts)["dwt_prod_summary"]
