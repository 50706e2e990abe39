"""The nightly run writes every table, and reruns leave the tables as one run would."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimsmith.__main__ import main
from dimsmith.operators.load import load_current, load_history
from dimsmith.plans.context import inputs
from dimsmith.plans.customer import run_customer_job
from dimsmith.plans.nightly import run_nightly
from dimsmith.sources.sinks import BucketedTable, Warehouse

RUN = dt.datetime(2028, 1, 1)
NEXT = dt.datetime(2028, 1, 2)


def bags(tables):
    return {name: Counter(tuple(r) for r in df.collect()) for name, df in tables.items()}


def test_rerun_with_the_same_run_time_changes_nothing(spark, scratch, sf0001):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    first = bags(run_nightly(inputs(spark, sf0001), wh, RUN))
    assert all(sum(b.values()) > 0 for b in first.values())
    again = bags(run_nightly(inputs(spark, sf0001), wh, RUN))
    assert again == first


def test_next_night_on_unchanged_staging_keeps_history_and_restamps_current(spark, scratch, sf0001):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    first = run_nightly(inputs(spark, sf0001), wh, RUN)
    hist_before = Counter(tuple(r) for r in first["dwd_hstr_customer"].collect())
    sales_hist_before = Counter(tuple(r) for r in first["dwf_hstr_sales"].collect())
    second = run_nightly(inputs(spark, sf0001), wh, NEXT)
    assert Counter(tuple(r) for r in second["dwd_hstr_customer"].collect()) == hist_before
    assert Counter(tuple(r) for r in second["dwf_hstr_sales"].collect()) == sales_hist_before
    stamps = second["dwd_customer"].select(F.min("etl_date"), F.max("etl_date")).first()
    assert stamps[0] == stamps[1] == NEXT
    landing_runs = second["dwd_pre_customer"].count()
    assert landing_runs == 2 * first["dwd_customer"].count()


def test_current_tables_keep_keys_unique_where_the_key_is_unique(spark, scratch, sf0001):
    tables = run_nightly(inputs(spark, sf0001), Warehouse(spark, f"{scratch}/warehouse"), RUN)
    cur = tables["dwd_customer"]
    assert cur.select("cust_id").distinct().count() == cur.count()
    hist = tables["dwd_hstr_customer"].where("is_current_record = 1")
    assert hist.groupBy("cust_id").count().where("count > 1").count() == 0


def test_enriched_night_adds_optional_columns(spark, scratch, sf0001):
    tables = run_nightly(inputs(spark, sf0001), Warehouse(spark, f"{scratch}/warehouse"), RUN, enrich=True)
    assert {"is_prg_memb", "pref_lang", "invalid_email", "credit_card_count"} <= set(tables["dwd_customer"].columns)
    assert {"prod_name_en", "srvc_spec_id", "rsrc_spec_id"} <= set(tables["dwt_prod_summary"].columns)
    assert tables["dwd_customer"].where("is_prg_memb <> 0").count() == 0


def test_columns_that_come_later_are_kept(spark, scratch, sf0001):
    inp, warehouse = inputs(spark, sf0001), Warehouse(spark, f"{scratch}/later")
    nights = [dt.datetime(2028, 1, day) for day in (1, 2, 3)]
    plain = run_customer_job(inp, warehouse, nights[0])
    assert "is_gift" not in plain["dwd_customer"].columns
    enriched = run_customer_job(inp, warehouse, nights[1], enrich=True)
    assert enriched["dwd_customer"].where("is_gift is null").count() == 0
    current = enriched["dwd_hstr_customer"].where("is_current_record = 1")
    assert current.count() > 0 and current.where("is_gift is null").count() == 0
    landed = enriched["dwd_pre_customer"]
    assert landed.where("is_gift is null").count() == landed.where("is_gift is not null").count()
    before = {name: df.count() for name, df in enriched.items()}
    with pytest.raises(ValueError, match="is_gift"):
        run_customer_job(inp, warehouse, nights[2])
    assert warehouse.landing("dwd_pre_customer").read().count() == before["dwd_pre_customer"]
    assert warehouse.table("dwd_hstr_customer").read().count() == before["dwd_hstr_customer"]


def test_a_changed_line_rewrites_only_its_buckets(spark, scratch, sf0001):
    items = spark.read.parquet(f"{sf0001}/cust.parquet").selectExpr("cust_id", "cust_since cdate", "cust_since udate", "st_id")
    current, history = (BucketedTable(spark, f"{scratch}/{name}", ["cust_id"], buckets=16) for name in ("now", "history"))
    load_current(current, items, RUN)
    load_history(history, items, "udate", "cdate", RUN)
    before = current.bucket_paths(), history.bucket_paths()
    line = items.where("cust_id is not null").orderBy("cust_id").limit(1).withColumn("st_id", F.lit(-1).cast("long"))
    now = load_current(current, line, NEXT)
    versions = load_history(history, line, "udate", "cdate", NEXT)
    for old, table in zip(before, (current, history)):
        new = table.bucket_paths()
        assert sum(old[b] != new[b] for b in old) == 1
    assert now.count() == items.count() and now.where("st_id = -1").count() == 1
    assert versions.count() == items.count() + 1 and versions.where("is_current_record = 0").count() == 1


def test_the_command_loads_a_night(spark, scratch, sf0001, capsys):
    main([sf0001, f"{scratch}/warehouse", "--run-time", "2028-01-01 00:00:00"])
    assert "dwf_hstr_sales" in capsys.readouterr().out
    sales = Warehouse(spark, f"{scratch}/warehouse").table("dwf_sales", "cust_ord_item_id")
    assert [r[0] for r in sales.read().select("etl_date").distinct().collect()] == [RUN]
    main([sf0001, f"{scratch}/warehouse", "--run-time", "2028-01-02 00:00:00", "--since", sf0001])
    assert [r[0] for r in sales.read().select("etl_date").distinct().collect()] == [RUN]  # nothing changed, so nothing was rebuilt
