"""Exact duplicate texts by progressive refinement.

Texts can only be equal if their lengths are, then if hashes of their first
bytes are, and only what is still together after both is hashed in full. Each
step counts small keys with partial aggregation before the shuffle, so a text
with millions of copies is a single counted row. Texts themselves stay where they
are; only lengths and hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.sieve import bitmap, free_name, sifted
from dimsmith.llm.storage import written
from dimsmith.operators.skew import heavy_keys, shared_join

PREFIX = 256


def duplicate_groups(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """Groups of equal texts, only those with several rows: one row per text and ``doc_id`` in it.

    Columns: ``doc_id``, ``sha256`` (of the text in UTF-8), ``keep_id`` (the
    largest ``doc_id`` of the group), ``group_size`` (rows) and ``copies``
    (rows that share this text and ``doc_id``). A null text counts as empty; a
    null ``doc_id`` is less than any other.
    """
    text = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    length, start = F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX))
    shapes = written(docs.select(length.alias("length"), start.alias("start")), "text-shapes")
    rows = docs.select("doc_id", text.alias("text"))
    for keys in (["length"], ["length", "start"]):
        shared = bitmap(shapes.groupBy(*keys).count().where("count > 1"), F.xxhash64(*keys))
        shapes = sifted(shapes, F.xxhash64(*keys), shared, True)
    text = F.col("text")
    left = sifted(rows, F.xxhash64(F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX))), shared, True)
    hashed = written(left.groupBy(F.sha2(text, 256).alias("sha256"), "doc_id").agg(F.count("*").alias("copies")), "equal-texts")
    groups = (
        hashed.groupBy(F.col("sha256").alias("_sha256")).agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .where("group_size > 1")
    )
    return shared_join(hashed, groups, "sha256", "_sha256", heavy_keys(hashed, "sha256"), "inner").drop("_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text: that of the largest ``doc_id``.

    Of rows that repeat both text and ``doc_id``, one stays. All columns are
    kept. Only rows whose ``doc_id`` may be one to drop are shuffled.
    """
    groups = duplicate_groups(docs)
    own, sha, more = (free_name(docs, n) for n in ("id", "sha", "again"))
    gone = written(groups.where("not (doc_id <=> keep_id) or copies > 1"), "dropped-copies").select(
        F.col("doc_id").alias(own), F.col("sha256").alias(sha), F.expr("doc_id <=> keep_id").alias(more)
    )
    bits = bitmap(gone, F.xxhash64(own))
    judged = sifted(docs, F.xxhash64("doc_id"), bits, True)
    same = F.col("doc_id").eqNullSafe(F.col(own)) & (F.sha2(F.coalesce("text", F.lit("")), 256) == F.col(sha))
    kept = judged.join(gone.where(~F.col(more)), same, "left_anti")
    again = gone.where(more)
    if not again.isEmpty():
        once = kept.join(again, same, "left_semi").withColumn(sha, F.sha2(F.coalesce("text", F.lit("")), 256))
        kept = kept.join(again, same, "left_anti").unionByName(once.dropDuplicates(["doc_id", sha]).drop(sha))
    return sifted(docs, F.xxhash64("doc_id"), bits, False).unionByName(kept)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies, and its text's digest.

    Rows that repeat both ``doc_id`` and text are all marked as kept.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    groups = duplicate_groups(docs).select(
        F.col("doc_id").alias("_id"), F.col("sha256").alias("_sha"), "keep_id", "group_size"
    )
    rows = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return (
        rows.join(groups, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha")), "left")
        .select(
            "doc_id",
            F.when(F.col("_sha").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            "text_sha256",
        )
        .withColumn("kept", F.expr("doc_id <=> keep_id"))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )
