"""Mixing sources to target weights by a low-discrepancy schedule of equal-sized blocks.

Each source's documents are put in a repeatable random order and laid end to
end; the result is cut into blocks of ``block`` words. A sequence of slots is
then dealt to the sources: slot ``n`` takes the point ``n * golden ratio mod
1``, and the cumulative weights of the sources say whose point it is. Such
points fill the unit interval evenly, so every stretch of the mix holds the
sources close to their weights. The k-th slot of a source reads its k-th block,
starting over when the source is used up.

Everything is DataFrame operations. No step gathers a whole source in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.llm.sieve import free_name
from dimsmith.llm.storage import written
from dimsmith.llm.totals import running_total

GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"
CELLS = 1024
CHUNKS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """One row per source: its size and the number of words the mix should take from it.

    ``docs`` has ``source`` and ``size``. Sources in code-point order, null
    last, get ``weights`` in turn and share the size of all documents by them.
    A target stops at ``most`` times the source's size; what is left over goes
    to the other sources by weight. That share per weight is the largest of
    the shares found when the sources are capped one by one, smallest ratio of
    limit to weight first.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_ratio", "_rank")
    sized = (
        docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") - 1) % len(weights) + 1))
        .withColumn("_ratio", most * F.col("source_size") / F.col("weight"))
    )
    total = F.sum("source_size").over(everything)
    capped = F.coalesce(F.sum(most * F.col("source_size")).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sized.withColumn("_share", (total - capped) / open_weight)
        .withColumn("_share", F.max("_share").over(everything))
        .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("weight") * F.col("_share")))
        .select("source", "source_size", "weight", "target")
    )


def _plan(targets: DataFrame, block: int) -> DataFrame:
    """Adds each source's words to take, blocks, slots, and its stretch [low, high) of the unit interval."""
    size, want = F.col("source_size"), F.col("want")
    slots = F.when(size > 0, F.floor(want / size) * F.col("blocks") + F.ceil((want % size) / block)).otherwise(0)
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.greatest(F.sum("slots").over(Window.partitionBy()), F.lit(1))
    return (
        targets.withColumn("group", _group(F.col("source")))
        .withColumn("want", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(size / block))
        .withColumn("slots", slots.cast("long"))
        .withColumn("_upto", F.sum("slots").over(before))
        .withColumn("low", (F.col("_upto") - F.col("slots")) / total)
        .withColumn("high", F.col("_upto") / total)
        .drop("_upto")
    )


def _group(source: Column) -> Column:
    """A source's name as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def schedule(spark: SparkSession, plan: DataFrame) -> DataFrame:
    """Deals slots to sources: (slot, group, turn), where turn counts the source's own slots from 0.

    A source whose points fall short of its slots by the sequence's small
    discrepancy gets the rest after the last point; one with more stops early.
    """
    count = plan.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    high, low = F.floor(F.col("id") / 2**20), F.col("id") % 2**20
    points = spark.range(count).select(
        F.col("id").alias("slot"),
        ((high * ((GOLDEN * 2**20) % 1) + low * GOLDEN) % 1).alias("point"),
    )
    stretches = plan.where("slots > 0").select(
        "group", "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"),
    )
    dealt = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(stretches, "cell")
        .where("point >= low and point < high")
        .select("slot", "group", F.floor(F.col("slot") / 2**16).alias("chunk"), F.lit(1).alias("one"))
    )
    turns = running_total(dealt, "one", ["group"], "chunk", ["slot"], "turn").select("slot", "group", "turn")
    got = dealt.groupBy("group").agg(F.count("*").alias("got"))
    short = (
        plan.join(got, "group", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots")
        .select("group", F.explode(F.sequence("got", F.col("slots") - 1)).alias("turn"))
        .select((F.lit(count) + F.col("turn")).alias("slot"), "group", "turn")
    )
    return turns.unionByName(short)


def _order(doc_id: str = "doc_id", text_hash: Column | str = "text_hash") -> Column:
    """Where a document stands among those of its source: by hashes, whose first part names a chunk."""
    text = F.col(text_hash) if isinstance(text_hash, str) else text_hash
    place = F.xxhash64(doc_id, F.when(F.col(doc_id).isNull(), text))
    return F.struct(F.pmod(place, F.lit(CHUNKS)).alias("chunk"), place.alias("place"), F.col(doc_id).alias("doc_id"), text.alias("text_hash"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, block: int = 1024) -> DataFrame:
    """The mix of ``docs`` (``doc_id``, ``source``, ``text_hash``, ``size``) as pieces of documents in slots.

    One row per slot and document in it: ``slot``, ``doc_id``, ``source``,
    ``text_hash``, ``size``, ``source_size``, ``target``, ``position`` (words of its source
    before the document), ``first`` and ``words`` (which of its words the slot
    takes). A document that the mix leaves out has one row with null ``slot``
    and 0 ``words``, and so has a document without words. Each source gives
    its target rounded to a whole word, and no word is taken more than
    ``most`` times. Repeated rows are separate documents. An empty table gives
    an empty mix.
    """
    plan = written(_plan(source_targets(docs, weights, most), block), "mix-plan")
    start, end = F.col("position"), F.col("position") + F.col("size")
    placed = docs.select("doc_id", "text_hash", "size", _group(F.col("source")).alias("group"), _order().alias("order"))
    placed = running_total(placed.withColumn("chunk", F.col("order.chunk")), "size", ["group"], "chunk", ["order"], "position").drop("order")
    filled = F.sequence(F.floor(start / block), F.floor((end - 1) / block))
    parts = placed.select(
        "group", "doc_id", "text_hash", "size", "position",
        F.explode(F.when(F.col("size") > 0, filled).otherwise(F.array(-1 - F.col("chunk")))).alias("block"),
    )
    turn, blocks = F.col("turn"), F.col("blocks")
    at = F.floor(turn / blocks) * F.col("source_size") + F.col("block") * block
    slots = (
        schedule(docs.sparkSession, plan).join(plan, "group").where("turn < slots")
        .withColumn("block", turn % blocks)
        .select("group", "block", "slot", F.least(F.lit(block), F.col("want") - at).alias("length"))
    )
    first = F.greatest(start, F.col("block") * block)
    words = F.least(end, F.col("block") * block + F.col("length")) - first
    return (
        parts.join(slots, ["group", "block"], "left")
        .withColumn("words", F.when(F.col("slot").isNull(), 0).otherwise(F.greatest(words, F.lit(0))))
        .withColumn("first", first - start)
        .join(plan.select("group", "source", "source_size", "target"), "group")
        .select("slot", "doc_id", "source", "text_hash", "size", "source_size", "target", "position", "first", "words")
    )


def _taken(docs: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``words_taken`` with ``source`` and ``text_hash``, which tell rows with the same ``doc_id`` apart."""
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
    return (
        mix_sources(written(sized, "mix-sizes"), weights, most)
        .withColumn("_same", F.when(F.col("size") == 0, F.monotonically_increasing_id()))
        .groupBy("source", "position", "doc_id", "text_hash", "size", "source_size", "target", "_same")
        .agg(F.sum("words").alias("taken"))
    )


def words_taken(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``source``, ``text``): how many of its words the mix takes."""
    return _taken(docs, weights, most).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``docs`` in the mix's proportions: each document as often as the mix takes it, in whole copies.

    The mix goes through a source's documents in a fixed order, again and again,
    so up to some document it takes each once more than after it. Hence one row
    for each source tells the copies of all its documents, which needn't be
    shuffled. The mix cuts at most one document of a source; that one counts as
    whole when at least half of it is taken. Documents without words are left
    out. Each row is a document of its own, also where ids are null or repeated.
    """
    copies = (
        _taken(docs, weights, most).where("size > 0").groupBy("source", _order().alias("order"))
        .agg(F.sum(F.round(F.col("taken") / F.col("size"))).cast("long").alias("copies"), F.count("*").alias("rows"))
    )
    copies = written(copies, "mix-copies")
    fewest = copies.groupBy(F.col("source").alias("of")).agg(
        F.min(F.floor(F.col("copies") / F.col("rows"))).alias("fewest"), F.max(F.ceil(F.col("copies") / F.col("rows"))).alias("most")
    )
    turns = copies.join(fewest, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", "fewest", "most").agg(
        F.max(F.when(F.col("copies") > F.col("fewest") * F.col("rows"), F.struct("order", "copies", "rows"))).alias("last")
    )
    plan = free_name(docs, "plan")
    turns = written(turns, "mix-turns").select(F.struct("*").alias(plan))

    place, last = _order(text_hash=F.xxhash64("text")), F.col(f"{plan}.last.order")
    found = docs.where(F.col("text").rlike(WORD)).join(turns, F.col("source").eqNullSafe(F.col(f"{plan}.of")))
    number = free_name(docs, "copies")
    plain = found.where(last.isNull() | (place != last)).withColumn(
        number, F.when(place < last, F.col(f"{plan}.most")).otherwise(F.col(f"{plan}.fewest"))
    )
    shared = _shared_out(found.where(place == last), f"{plan}.last", number)
    copy = free_name(docs, "copy")
    found = plain.select(*docs.columns, number).unionByName(shared.select(*docs.columns, number)).where(F.col(number) > 0)
    return found.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), number))).select(*docs.columns)


def _shared_out(repeated: DataFrame, group: str, name: str) -> DataFrame:
    """Adds ``name``: the ``copies`` of each ``group``, which equal rows have in common, divided evenly among its ``rows`` rows."""
    row, one, chunk, key, before = (free_name(repeated, n) for n in ("row", "one", "chunk", "key", "before"))
    rows = repeated.withColumns({row: F.monotonically_increasing_id(), one: F.lit(1), key: F.xxhash64(f"{group}.order")})
    rows = written(rows.withColumn(chunk, F.pmod(row, F.lit(CHUNKS))), "mix-repeated")
    rows = running_total(rows, one, [key], chunk, [row], before)

    def upto(n: Column) -> Column:
        return F.floor(n * F.col(f"{group}.copies") / F.col(f"{group}.rows"))

    return rows.withColumn(name, upto(F.col(before) + 1) - upto(F.col(before)))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that an even mix of all documents takes from each, with its source's size and target."""
    return words_taken(spark.read.parquet(f"{folder}/documents.parquet"))
