"""Repair of conversations by run-length dynamic programming.

A good conversation has an optional system turn, then pairs of a user's and an
assistant's turn. Turns can be kept, given another role, deleted or inserted,
each at a cost, and the cheapest repair is wanted.

What can be done with a turn depends on its role and fault only. It is a matrix
of the least costs from each state of the conversation to each other, and turns
in a row are a min-plus product of matrices. Equal turns in a row are one run,
advanced through powers of its matrix by squaring. A long conversation lies in
several parts, each reduced to its matrix by another task. From the costs that
then are known at the end of each part, the parts are unrolled into edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from dimsmith.llm.storage import written

SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States: nothing yet, after a system turn, after a user's, after an assistant's. A conversation can end in the first or last.
STATES = range(4)
NEXT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "x": (None,) * 4}
FOLLOWING = (2, 2, 3, 2)  # the state after the only user's or assistant's turn that can follow
AT_END = (0, 2 * INSERT, INSERT, 0)
# A turn's code is the initial of its role (x: any other) if it is sound, in upper case if truncated, and else a digit.
FAULTS = {"blank": "0123", "duplicate": "4567", "truncated": "SUAX"}

Matrix = tuple[tuple[float, ...], ...]
ENDLESS = float("inf")
REMEMBERED = 1000  # codes of longer parts are too large to keep


def product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + b[k][j] for k, x in enumerate(row)) for j in STATES) for row in a)


def advance(a: Matrix, costs: tuple) -> tuple:
    """The costs before a step, from those after it."""
    return tuple(min(x + y for x, y in zip(row, costs)) for row in a)


def choices(code: str, state: int) -> Iterator[tuple[str, float, int]]:
    """What can be done with a turn, its cost and the state after it, in the order of the edits' initials.

    K keeps the turn, D deletes it, and r and t make it a user's or an
    assistant's turn.
    """
    yield "D", DELETE, state
    if code.isalpha():
        more = TRUNCATED * code.isupper()
        if (to := NEXT[code.lower()][state]) is not None:
            yield "K", more, to
        yield "tr"[FOLLOWING[state] == 2], REROLE + more, FOLLOWING[state]


@cache
def power(code: str, exponent: int) -> Matrix:
    """The least costs of ``2 ** exponent`` turns with this code, inserted turns before each of them included."""
    if exponent:
        return product(power(code, exponent - 1), power(code, exponent - 1))
    step = [[min((c for _, c, to in choices(code, a) if to == b), default=ENDLESS) for b in STATES] for a in STATES]
    insert = [[0 if a == b else INSERT if b == FOLLOWING[a] else ENDLESS for b in STATES] for a in STATES]
    return product(product(insert, insert), step)


@lru_cache(10_000)
def part_costs(codes: str) -> Matrix:
    """The least costs from each state before these turns to each state after them."""
    total = tuple(tuple(0 if a == b else ENDLESS for b in STATES) for a in STATES)
    for code, run in groupby(codes):
        length = sum(1 for _ in run)
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                total = product(total, power(code, exponent))
    return total


@cache
def unrolled_turn(code: str, after: tuple, state: int) -> tuple[str, int]:
    """The cheapest edits up to and with one turn, of equals those with the least initials, and the state after it."""
    before, edits = advance(power(code, 0), after), ""
    while True:
        found = {edit: to for edit, cost, to in choices(code, state) if cost + after[to] == before[state]}
        if "D" in found:
            return edits + "D", state
        if INSERT + before[FOLLOWING[state]] == before[state]:
            edits, state = edits + "ji"[FOLLOWING[state] == 2], FOLLOWING[state]
        else:
            edit = "K" if "K" in found else min(found)
            return edits + edit, found[edit]


@cache
def earlier_costs(code: str, after: tuple) -> tuple[tuple, float]:
    """The costs before a turn, less their minimum, and that minimum."""
    before = advance(power(code, 0), after)
    return tuple(x - min(before) for x in before), min(before)


@lru_cache(10_000)
def unrolled(codes: str, after: tuple, last: bool) -> list[tuple[str, int]]:
    """For each state before these turns, the cheapest edits and the state after them; i and j insert a user's or an assistant's turn."""
    costs = [tuple(x - min(after) for x in after)]
    for code in reversed(codes):
        costs.append(earlier_costs(code, costs[-1])[0])
    out = []
    for state in STATES:
        edits = []
        for code, later in zip(codes, costs[-2::-1]):
            edit, state = unrolled_turn(code, later, state)
            edits.append(edit)
        if last:
            edits.append(("", "ij", "j", "")[state])
        out.append(("".join(edits), state))
    return out


def each_row(df: DataFrame, function: Callable[[dict], list[dict]], schema: str) -> DataFrame:
    """The rows that ``function`` makes of each row."""
    kind = to_arrow_schema(_parse_datatype_string(schema))

    def batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            yield pa.RecordBatch.from_pylist([new for row in frame.to_pylist() for new in function(row)], kind)

    return df.mapInArrow(batches, schema)


def brief(function: Callable, codes: str, *more) -> object:
    """``function`` of ``codes``, remembered if they are short."""
    return (function if len(codes) <= REMEMBERED else function.__wrapped__)(codes, *more)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` in order, with ``at``, a number that rises from turn to turn, by one within each part of the table.

    Ties on ``turn`` go by role, then by text. A conversation may cross parts, so
    its length has no bound.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.substring(text, 1, 100).alias("start"), F.monotonically_increasing_id().alias("copy"),
    )
    spread = rows.repartitionByRange("conv_id", "turn", "role", "start", "copy")
    rows = spread.sortWithinPartitions("conv_id", "turn", "role", "text")
    return written(rows.drop("start", "copy").withColumn("at", F.monotonically_increasing_id()), "ordered-turns")


def coded_parts(ordered: DataFrame) -> DataFrame:
    """Each conversation's turns in each part of the table: ``conv_id``, ``begin`` (the first ``at``) and ``codes`` in order."""
    same = F.unhex(F.sha2(F.concat("role", F.lit("\0"), "text"), 256))
    visible = F.rtrim(F.col("text"), F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    rows = ordered.select(
        "conv_id", "at", same.alias("same"), F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        (visible == "").alias("blank"), (~F.substring(visible, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    new = rows.groupBy("conv_id", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    code = (
        F.when(F.col("blank"), F.translate("initial", "suax", FAULTS["blank"]))
        .when(F.col("new").isNull(), F.translate("initial", "suax", FAULTS["duplicate"]))
        .when(F.col("truncated"), F.upper("initial")).otherwise(F.col("initial"))
    )
    turns = F.sort_array(F.collect_list(F.struct("at", code.alias("code"))))
    return (
        rows.join(new, "at", "left").groupBy("conv_id", F.shiftright("at", 33).alias("part"))
        .agg(F.min("at").alias("begin"), turns.alias("turns"))
        .select("conv_id", "begin", F.array_join("turns.code", "").alias("codes"))
    )


def edited_parts(parts: DataFrame) -> DataFrame:
    """``parts`` with ``edits``, the cheapest ones over each whole conversation, and ``cost``, that of the conversation, at its first part.

    Of edits that cost the same, those with the least initials are taken. Only
    matrices and states of a conversation's parts meet in one task, not its turns.
    """
    def in_order(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("begin", *columns))).alias("parts"))

    def summed(row: dict) -> list[dict]:
        costs = brief(part_costs, row["codes"])
        return [{"conv_id": row["conv_id"], "begin": row["begin"], "costs": [min(x, 1e15) for line in costs for x in line]}]

    def costs_after(row: dict) -> list[dict]:
        after, out = AT_END, []
        for part in reversed(row["parts"]):
            out.append({"begin": part["begin"], "after": after, "last": not out, "cost": None})
            after = advance([part["costs"][i : i + 4] for i in range(0, 16, 4)], after)
        out[-1]["cost"] = int(after[0])
        return out

    def all_edits(row: dict) -> list[dict]:
        after = tuple(x - min(row["after"]) for x in row["after"])
        found = brief(unrolled, row["codes"], after, row["last"])
        return [{k: row[k] for k in ("conv_id", "begin", "codes", "cost")} | {"edits": [e for e, _ in found], "states": [s for _, s in found]}]

    def entered(row: dict) -> list[dict]:
        state, out = 0, []
        for part in row["parts"]:
            out.append({"begin": part["begin"], "state": state})
            state = part["states"][state]
        return out

    key = f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, begin long"
    costs = in_order(each_row(parts, summed, f"{key}, costs array<double>"), "costs")
    after = each_row(costs, costs_after, "begin long, after array<double>, last boolean, cost long")
    edits = written(each_row(
        parts.join(after, "begin"), all_edits, f"{key}, codes string, cost long, edits array<string>, states array<int>"
    ), "part-edits")
    state = each_row(in_order(edits, "states"), entered, "begin long, state int")
    return edits.join(state, "begin").select("conv_id", "begin", "codes", "cost", F.get("edits", "state").alias("edits"))


def repaired_turns(ordered: DataFrame, parts: DataFrame) -> DataFrame:
    """The turns after ``parts``' edits: ``conv_id``, ``at`` and ``step`` (their order), ``role``, ``text`` and ``edit`` (K, R or I)."""
    steps = parts.select("begin", F.posexplode(F.regexp_extract_all("edits", F.lit("([ij]*[DKrt][ij]*)"))).alias("nth", "edits"))
    steps = steps.select((F.col("begin") + F.col("nth")).alias("at"), "edits").where("edits <> 'D'")
    rows = ordered.join(steps, "at").select("*", F.posexplode(F.split("edits", "")).alias("step", "one")).where("one <> 'D'")
    role = F.when(F.col("one").isin("i", "r"), "user").when(F.col("one").isin("j", "t"), "assistant").otherwise(F.col("role"))
    text = F.when(F.col("one").isin("i", "j"), "").otherwise(F.col("text"))
    return rows.select("conv_id", "at", "step", role.alias("role"), text.alias("text"), F.translate("one", "ijrt", "IIRR").alias("edit"))


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, in order, read as a stream: no conversation is held in memory."""

    def digests(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for frame in frames:
            done = []
            for row in frame.to_pylist():
                if digest is None or row["conv_id"] != now:
                    if digest:
                        done.append({"conv_id": now, "repaired_sha256": digest.hexdigest()})
                    now, digest, line = row["conv_id"], hashlib.sha256(), ""
                else:
                    line = "\n"
                digest.update(f"{line}{row['role']}:{row['text']}".encode())
            yield pa.RecordBatch.from_pylist(done, kind)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "repaired_sha256": digest.hexdigest()}], kind)

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    kind = to_arrow_schema(_parse_datatype_string(schema))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").drop("at", "step").mapInArrow(digests, schema)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The turns of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) in order, their parts with edits, and the repaired turns.

    A turn is blank if it has no visible character, a duplicate if its
    conversation had its role and text before, and truncated if it doesn't end a
    sentence. Blank turns and duplicates are deleted, at 4 each as any deletion;
    another role costs 3, an inserted empty turn 3, and a truncated turn that
    stays 3. A null role or text counts as empty, and turns without a number
    come first. Other columns are left out.
    """
    ordered = ordered_turns(turns)
    parts = written(edited_parts(written(coded_parts(ordered), "coded-turns")), "edited-turns")
    return ordered, parts, repaired_turns(ordered, parts)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair, and a digest of the repaired text.

    Columns: ``conv_id``, ``gaps`` (turn numbers missing between the least and
    the greatest), ``blank``, ``duplicate`` and ``truncated`` (turns by their
    first fault), ``illegal`` (neighbours in an order that no good conversation
    has), ``cost``, ``audit`` (initials of Keep, Rerole, Delete and Insert in order)
    and ``repaired_sha256`` (of ``role:text`` lines). Conversations that only
    ``conversations`` (``conv_id``) has get zeros and empty texts.
    """
    ordered, parts, repaired = repair(turns)
    gaps = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")
    )
    initials = F.translate("codes", "SUAX01234567", "suaxsuaxsuax")
    legal = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    counts = {k: F.length("codes") - F.length(F.translate("codes", v, "")) for k, v in FAULTS.items()}
    own = parts.select(
        "conv_id", "begin", "cost", F.translate("edits", "ijrt", "IIRR").alias("edits"), F.length("codes").alias("turns"), legal.alias("legal"),
        F.substring(initials, 1, 1).alias("first"), F.substring(initials, -1, 1).alias("last"), *[c.alias(k) for k, c in counts.items()],
    )
    joined = F.sort_array(F.collect_list(F.struct("begin", "edits", "first", "last")))
    own = own.groupBy("conv_id").agg(
        *[F.sum(k).alias(k) for k in (*counts, "turns", "legal", "cost")], joined.alias("parts")
    )
    between = F.zip_with(F.slice("parts.last", 1, F.size("parts") - 1), F.slice("parts.first", 2, F.size("parts")), lambda a, b: F.concat(a, b))
    legal = F.col("legal") + F.size(F.filter(between, lambda x: x.isin("su", "ua", "au")))
    own = own.select("conv_id", *counts, "cost", (F.col("turns") - 1 - legal).alias("illegal"), F.array_join("parts.edits", "").alias("audit"))
    found = gaps.unionByName(own, True).unionByName(text_digests(repaired), True)
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id").distinct(), True)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    nothing = hashlib.sha256().hexdigest()
    return found.groupBy("conv_id").agg(
        *[F.coalesce(F.max(k), F.lit(0)).cast("long").alias(k) for k in numbers], F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(nothing)).alias("repaired_sha256"),
    )
