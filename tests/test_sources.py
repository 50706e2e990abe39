"""Staging reads with declared schemas, and warehouse sinks that never overwrite what they read."""

import pytest
from pyspark.sql import functions as F

from dimsmith.sources import schemas
from dimsmith.sources.sinks import BucketedTable, LandingTable
from dimsmith.sources.staging import JdbcPartitioning, Staging, StagingSchemaError


def test_declared_schema_matches_the_export(spark, sf0001):
    df = Staging(spark, root=sf0001).table("cust_ord_item")
    assert df.schema == schemas.CORE["cust_ord_item"]
    assert df.count() == spark.read.parquet(f"{sf0001}/cust_ord_item.parquet").count()


def test_retyped_or_missing_column_fails(spark, scratch, sf0001):
    cust = spark.read.parquet(f"{sf0001}/cust.parquet")
    cust.withColumn("st_id", F.col("st_id").cast("string")).write.parquet(f"{scratch}/a/cust.parquet")
    cust.drop("cust_since").write.parquet(f"{scratch}/b/cust.parquet")
    with pytest.raises(StagingSchemaError, match="st_id"):
        Staging(spark, root=f"{scratch}/a").table("cust")
    with pytest.raises(StagingSchemaError, match="missing column cust_since"):
        Staging(spark, root=f"{scratch}/b").table("cust")


def test_optional_table_absent_is_empty_with_declared_schema(spark, sf0001):
    df = Staging(spark, root=sf0001).optional("lylty_prg_memb")
    assert df.count() == 0 and df.schema == schemas.OPTIONAL["lylty_prg_memb"]


def test_join_to_an_absent_table_shuffles_nothing(spark, sf0001):
    members = Staging(spark, root=sf0001).optional("lylty_prg_memb")
    joined = spark.range(10).toDF("cust_id").join(members.groupBy("cust_id").count(), "cust_id", "left")
    assert joined.where("count is null").count() == 10
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()


def test_bucketed_table_rewrites_only_touched_buckets_and_keeps_its_archive(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", ["id"], buckets=4)
    assert table.read() is None
    table.replace(spark.range(100))
    before = table.bucket_paths()
    one = spark.range(5, 6)
    [touched] = table.buckets_of(one)
    changed = table.read_live([touched]).withColumn("old", F.col("id") == 5)
    table.replace(changed, archived=F.col("old"))
    after = table.bucket_paths()
    assert [b for b in before if before[b] != after[b]] == [touched]
    assert sorted(r["id"] for r in table.read().collect()) == list(range(100))
    assert table.read_live().where("id = 5").count() == 0
    assert table.read().where("old is null").count() == 100 - changed.count()
    with pytest.raises(ValueError, match="4 buckets"):
        BucketedTable(spark, f"{scratch}/t", ["id"], buckets=5).replace(one)


def test_an_empty_load_makes_an_empty_table(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", ["id"])
    table.replace(spark.range(0))
    assert table.read().columns == ["id"] and table.read().count() == 0


def test_landing_rerun_replaces_only_its_own_run(spark, scratch):
    landing = LandingTable(spark, f"{scratch}/l")
    landing.append(spark.range(2), "r1")
    landing.append(spark.range(3), "r2")
    landing.append(spark.range(3), "r2")
    assert landing.read().count() == 5


def test_database_tables_and_options(spark):
    staging = Staging(spark, jdbc_url="jdbc:none", jdbc_properties={"user": "u"}, partitioning={"prod": JdbcPartitioning("prod_id", 1, 9, 4)})
    assert staging.jdbc_options("cust") == {"url": "jdbc:none", "dbtable": "dwh_stg.stg_dce_cust", "preferTimestampNTZ": "true", "user": "u"}
    assert staging.jdbc_options("dwf_gift_detail")["dbtable"] == "dwh.dwf_gift_detail"
    assert staging.jdbc_options("dwt_msisdn_change_hstr")["dbtable"] == "dwh.dwt_msisdn_change_hstr"
    parts = staging.jdbc_options("prod")
    assert [parts[k] for k in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")] == ["prod_id", "1", "9", "4"]


def test_code_sets_of_a_database_make_one_code_table(spark, monkeypatch):
    ids = {table: id_col for _, table, id_col in schemas.CODE_TABLES}
    monkeypatch.setattr(Staging, "_jdbc", lambda self, name: spark.createDataFrame([(7, name)], f"{ids[name]} int, name string"))
    codes = Staging(spark, jdbc_url="jdbc:none").table("gnl_code")
    assert {tuple(r) for r in codes.collect()} == {(7, s, table, None) for s, table, _ in schemas.CODE_TABLES}
