"""Customer dimension: one row per customer with party attributes and behaviour flags.

Stages are ``DataFrame -> DataFrame`` functions named ``add_*`` or ``build_*``.
Functions named like a report take ``(spark, staging_dir)`` and read the
staged tables themselves. The nightly job (``run_customer_job``) appends the
dimension to its landing table, upserts the current-state table by
``cust_id`` and versions the type-2 history on the party's update time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators import load
from dimsmith.operators.lookup import CodeBook, SmallTable, hint_small
from dimsmith.operators.reshape import pivot_max
from dimsmith.operators.selection import exists_flag, latest_rows, one_row_per_key, row_with_greatest
from dimsmith.plans import codes as C
from dimsmith.plans.context import DEFAULT_RUN_TS, PipelineInputs, inputs
from dimsmith.sources.sinks import Warehouse, run_tag

KEY = "cust_id"
# Party columns that take the suffix _party in the dimension.
SUFFIXED_PARTY_COLUMNS = ("st_id", "sdate", "edate", "cdate", "cuser", "udate", "uuser")
ADDRESS_COLUMNS = ["city_id", "city_name", "cntry_id", "cntry_name"]
# Landing-table columns the load ignores.
LANDING_IGNORED = ("cust_acq_id", "is_actv_cust_acq")


# ---------------------------------------------------------------- stages


def build_customer_base(cust: DataFrame, party: DataFrame, code_book: CodeBook) -> DataFrame:
    """Customers joined to their party, with status, customer type and party type decoded.

    A customer without a staged party, or with a NULL or unknown code in any
    of the three roles, drops. Customers sharing a party each keep a row.
    """
    c = cust.select(
        KEY, "party_id", F.col("st_id").alias("st_id_cust"), "cust_tp_id", "new_cust_id", "cust_since"
    )
    party_cols = [
        F.col(n).alias(f"{n}_party") if n in SUFFIXED_PARTY_COLUMNS else F.col(n)
        for n in party.columns
        if n != "party_id"
    ]
    p = party.select("party_id", *party_cols)
    base = c.join(p, "party_id", "inner")
    base = code_book.decode(base, "st_id_cust", C.GNL_ST, {"name": "st"}, "inner")
    base = code_book.decode(base, "cust_tp_id", C.CUST_TP, {"name": "cust_tp"}, "inner")
    base = code_book.decode(base, "party_tp_id", C.PARTY_TP, {"name": "party_tp"}, "inner")
    ordered = [n for n in c.columns] + [n for n in p.columns if n != "party_id"] + ["st", "cust_tp", "party_tp"]
    return base.select(*ordered)


def add_account_count(dim: DataFrame, cust_acct: DataFrame) -> DataFrame:
    """``cust_acct_count``: accounts of every type per customer; NULL, not 0, with none."""
    counts = cust_acct.groupBy(KEY).agg(F.count(F.lit(1)).alias("cust_acct_count"))
    return dim.join(counts, KEY, "left")


def add_card_count(dim: DataFrame, cust_acct: DataFrame, cards: DataFrame) -> DataFrame:
    """``credit_card_count``: card links over all the customer's accounts; NULL with none."""
    links = cards.join(cust_acct.select("cust_acct_id", KEY), "cust_acct_id", "inner")
    counts = links.groupBy(KEY).agg(F.count(F.lit(1)).alias("credit_card_count"))
    return dim.join(counts, KEY, "left")


def add_latest_address(dim: DataFrame, addr: DataFrame, owner_filter=None) -> DataFrame:
    """City and country of the address with the highest ``addr_id`` whose ``row_id`` is the customer.

    The owner type is not checked unless ``owner_filter`` (a condition on
    ``addr``) is given, so by default a product address whose ``row_id``
    equals a ``cust_id`` counts too. NULL columns when there is none.
    """
    a = addr if owner_filter is None else addr.where(owner_filter)
    best = row_with_greatest(a, "row_id", "addr_id", ADDRESS_COLUMNS)
    return dim.join(best, F.col(KEY) == F.col("row_id"), "left").drop("row_id")


def add_loyalty_flag(dim: DataFrame, memberships: DataFrame) -> DataFrame:
    """``is_prg_memb``: 1 when the customer has any loyalty programme membership row."""
    return exists_flag(dim, KEY, memberships, KEY, "is_prg_memb")


def add_acquisition(dim: DataFrame, cust_acq: DataFrame) -> DataFrame:
    """Web source, medium and campaign of the customer's acquisition row with the highest id."""
    latest = latest_rows(cust_acq, [KEY], "cust_acq_id").select(
        KEY, "web_acq_source", "web_acq_medium", "web_acq_campaign"
    )
    return dim.join(latest, KEY, "left")


def add_gift_flag(dim: DataFrame, gifts: DataFrame) -> DataFrame:
    """``is_gift``: 1 when the customer sent a gift that has a recipient."""
    sent = gifts.where(F.col("trgt_cust_id").isNotNull())
    return exists_flag(dim, KEY, sent, "src_cust_id", "is_gift")


def add_referral_flag(dim: DataFrame, invitations: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """``is_referral``: 1 when the customer sent an invitation in the referral status to someone else.

    Both values must be present and differ; a self-referral does not count.
    """
    referrals = invitations.where(
        (F.col("st_id") == codes.referral_invitation_status)
        & (F.col("src_alt_val") != F.col("trgt_alt_val"))
    )
    return exists_flag(dim, KEY, referrals, "src_cust_id", "is_referral")


def build_preferences(prefs: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """Nine topic flags per customer: the greatest selection among its active rows of each topic.

    A flag is NULL when the customer has no active row for the topic.
    """
    active = prefs.where(F.col("is_actv") == 1)
    return pivot_max(active, KEY, "ntf_topic_id", "is_slct", list(codes.topic_flags))


def build_preference_defaults(system_prefs: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """One row: the greatest active system-wide selection of each topic, NULL when none."""
    active = system_prefs.where(F.col("is_actv") == 1)
    return active.agg(
        *[
            F.max(F.when(F.col("ntf_topic_id") == topic, F.col("is_slct"))).alias(f"{name}_default")
            for name, topic in codes.topic_flags
        ]
    )


def add_preferences(dim: DataFrame, prefs: DataFrame, system_prefs: DataFrame | None = None, codes=C.DEFAULT_CODES) -> DataFrame:
    """Adds the nine topic flags; a missing flag takes the system default, else stays NULL.

    The defaults are one row (a global aggregate), so attaching them is a
    broadcast join against a single row, never a cartesian product.
    """
    out = dim.join(build_preferences(prefs, codes), KEY, "left")
    if system_prefs is None:
        return out
    defaults = build_preference_defaults(system_prefs, codes).withColumn("__one", F.lit(1))
    out = out.withColumn("__one", F.lit(1)).join(F.broadcast(defaults), "__one", "left")
    for name, _ in codes.topic_flags:
        out = out.withColumn(name, F.coalesce(F.col(name), F.col(f"{name}_default")))
    return out.drop("__one", *[f"{name}_default" for name, _ in codes.topic_flags])


def add_languages(dim: DataFrame, apl_user: DataFrame, lang) -> DataFrame:
    """Preferred and notification language of the customer's party, by name.

    One application user per party is used: the lowest
    ``(pref_lang_id, ntf_pref_lang_id)``, NULLs last, so a party with several
    users still gives one row per customer. One language table (a DataFrame
    or a ``SmallTable``) plays both roles and is broadcast when proven small.
    """
    users = one_row_per_key(
        apl_user.select("party_id", "pref_lang_id", "ntf_pref_lang_id").where(F.col("party_id").isNotNull()),
        ["party_id"],
        [("pref_lang_id", False), ("ntf_pref_lang_id", False)],
    )
    src = lang.df if isinstance(lang, SmallTable) else lang
    names = hint_small(lang, src.select("lang_id", "name").dropDuplicates(["lang_id"]))
    users = users.join(
        names.select(F.col("lang_id").alias("__pl"), F.col("name").alias("pref_lang")),
        F.col("pref_lang_id") == F.col("__pl"),
        "left",
    ).join(
        names.select(F.col("lang_id").alias("__nl"), F.col("name").alias("ntf_pref_lang")),
        F.col("ntf_pref_lang_id") == F.col("__nl"),
        "left",
    ).drop("__pl", "__nl")
    return dim.join(users, "party_id", "left")


def add_invalid_email(dim: DataFrame, apl_user: DataFrame, codes=C.DEFAULT_CODES) -> DataFrame:
    """``invalid_email``: 1 when any application user of the party has an invalid-e-mail status."""
    lo, hi = codes.invalid_email_status_range
    invalid = apl_user.where(F.col("st_id").between(lo, hi))
    return exists_flag(dim, "party_id", invalid, "party_id", "invalid_email")


def build_customer_dimension(inp: PipelineInputs, enrich: bool = False) -> DataFrame:
    """The customer dimension without its load stamp.

    Base attributes, account count and latest address. With ``enrich`` the
    card count, loyalty, acquisition, gift, referral, preference, language
    and e-mail columns are added from their (optional) staging tables.
    """
    dim = build_customer_base(inp.table("cust"), inp.table("party"), inp.code_book)
    dim = add_account_count(dim, inp.table("cust_acct"))
    dim = add_latest_address(dim, inp.table("addr"))
    if enrich:
        dim = add_card_count(dim, inp.table("cust_acct"), inp.optional("credit_card_cust_acct"))
        dim = add_loyalty_flag(dim, inp.optional("lylty_prg_memb"))
        dim = add_acquisition(dim, inp.optional("cust_acq"))
        dim = add_gift_flag(dim, inp.optional("dwf_gift_detail"))
        dim = add_referral_flag(dim, inp.optional("refer_invit_hstr"), inp.codes)
        dim = add_preferences(dim, inp.optional("cust_cmmnc_pref"), inp.optional("syst_cmmnc_pref"), inp.codes)
        dim = add_languages(dim, inp.optional("apl_user"), inp.small("lang"))
        dim = add_invalid_email(dim, inp.optional("apl_user"), inp.codes)
    return dim


# ---------------------------------------------------------------- job


def run_customer_job(inp: PipelineInputs, warehouse: Warehouse, run_ts=DEFAULT_RUN_TS, enrich: bool = False) -> dict:
    """The nightly customer load; returns the written tables.

    1. Appends the dimension, without ``etl_date``, to ``dwd_pre_customer``.
    2. Upserts ``dwd_customer`` by ``cust_id``, stamping ``run_ts``.
    3. Versions ``dwd_hstr_customer`` from the landed rows on
       ``udate_party``, else ``cdate_party``, never tracking ``etl_date``.

    Every write goes to a new location; a rerun with the same ``run_ts``
    leaves the tables as one run would, because each step is idempotent.
    Enrichment may be switched on later; a run without columns that the
    tables already have fails before it writes anything.
    """
    tag = run_tag(run_ts)
    dim = build_customer_dimension(inp, enrich).drop(*LANDING_IGNORED)
    current = warehouse.table("dwd_customer", KEY)
    load.require_columns(current.read(), dim)
    landing = warehouse.landing("dwd_pre_customer")
    landing.append(dim, tag)
    batch = landing.read_run(tag)
    history = warehouse.table("dwd_hstr_customer", KEY)
    return {
        "dwd_customer": load.load_current(current, batch, run_ts),
        "dwd_hstr_customer": load.load_history(history, batch, "udate_party", "cdate_party", run_ts),
        "dwd_pre_customer": landing.read(),
    }


# ---------------------------------------------------------------- reports over a staging folder


def customer_base(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return build_customer_base(inp.table("cust"), inp.table("party"), inp.code_book)


def customer_account_count(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return add_account_count(inp.table("cust").select(KEY), inp.table("cust_acct"))


def customer_card_count(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return add_card_count(
        inp.table("cust").select(KEY), inp.table("cust_acct"), inp.optional("credit_card_cust_acct")
    )


def customer_latest_address(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return add_latest_address(inp.table("cust").select(KEY), inp.table("addr"))


def customer_loyalty_flag(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return add_loyalty_flag(inp.table("cust").select(KEY), inp.optional("lylty_prg_memb"))


def customer_acquisition(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return add_acquisition(inp.table("cust").select(KEY), inp.optional("cust_acq"))


def customer_gift_flag(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return add_gift_flag(inp.table("cust").select(KEY), inp.optional("dwf_gift_detail"))


def customer_referral_flag(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return add_referral_flag(inp.table("cust").select(KEY), inp.optional("refer_invit_hstr"), inp.codes)


def customer_preferences(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return add_preferences(inp.table("cust").select(KEY), inp.optional("cust_cmmnc_pref"), None, inp.codes)


def customer_preference_defaults(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    return add_preferences(
        inp.table("cust").select(KEY), inp.optional("cust_cmmnc_pref"), inp.optional("syst_cmmnc_pref"), inp.codes
    )


def customer_languages(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    out = add_languages(inp.table("cust").select(KEY, "party_id"), inp.optional("apl_user"), inp.small("lang"))
    return out.select(KEY, "pref_lang", "ntf_pref_lang")


def customer_invalid_email(spark: SparkSession, staging_dir: str) -> DataFrame:
    inp = inputs(spark, staging_dir)
    out = add_invalid_email(inp.table("cust").select(KEY, "party_id"), inp.optional("apl_user"), inp.codes)
    return out.select(KEY, "invalid_email")


def customer_dimension_job(spark: SparkSession, staging_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Runs the customer load into an empty warehouse in the shared checkpoint folder; returns its current-state table."""
    return run_customer_job(inputs(spark, staging_dir), Warehouse.fresh(spark), run_ts)["dwd_customer"]
