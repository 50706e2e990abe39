"""Conversation repair against a search over all edits, on turns made up for these tests."""

import collections
import hashlib
import random
import re

import pytest

from dimsmith.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, at string"
ORDER = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def slow_report(turns):
    """The report on one conversation, from the cheapest and then least edits that are left from each turn on."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, faults = set(), []
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else "-")
        seen.add((role, text))

    def with_inserts(best):
        """Up to two turns can be inserted before going on."""
        for _ in range(2):
            best = [
                min(best[q], (3 + best[to][0], "I" + best[to][1], [(("assistant" if q == 2 else "user"), ""), *best[to][2]]), key=lambda x: x[:2])
                for q, to in enumerate((2, 2, 3, 2))
            ]
        return best

    never = (10**9, "", [])
    best = with_inserts([(0, "", []), never, never, (0, "", [])])
    for (_, role, text), fault in reversed(list(zip(turns, faults))):
        before = []
        for q in range(4):
            ways = [(4 + best[q][0], "D" + best[q][1], best[q][2])]
            if fault in "t-":
                more, to, other = 3 * (fault == "t"), 3 if q == 2 else 2, "assistant" if q == 2 else "user"
                if kept := ORDER.get((role[:1], q)):
                    ways.append((more + best[kept][0], "K" + best[kept][1], [(role, text), *best[kept][2]]))
                ways.append((3 + more + best[to][0], "R" + best[to][1], [(other, text), *best[to][2]]))
            before.append(min(ways, key=lambda x: x[:2]))
        best = with_inserts(before)
    cost, audit, repaired = best[0]
    numbers = [t for t, *_ in turns if t is not None]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in "bdt"),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(),
    )


def made_up_turns():
    """Short conversations with all faults and odd roles, a long one, and runs of equal turns."""
    pick = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Fine.", "Cut off", "", " \n\t", None, "Why?", "é", "No. ", "Ends. \n", *(f"Turn {i}." for i in range(30))]
    rows = [
        (conv, pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts), "x")
        for conv in range(150) for _ in range(pick.randint(1, 9))
    ]
    rows += [(1000, i, pick.choice(roles[:4]), f"{i}" + pick.choice([".", ""]), "x") for i in range(700)]
    rows += [(1001, 5, "user", "Again.", "x")] * 300 + [(1002, i, "user", f"{i}.", "x") for i in range(200)]
    return [*rows, (None, 1, "user", "No id.", "x"), (None, 2, "assistant", "Yes.", "x")]


@pytest.fixture()
def many_parts(spark):
    """Small tables stay in several parts, so that conversations cross them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_report(spark, many_parts):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA)
    assert conversations.ordered_turns(turns.where("conv_id = 1001")).selectExpr("shiftright(at, 33)").distinct().count() > 1
    by_id = collections.defaultdict(list)
    for conv, *turn, _ in rows:
        by_id[conv].append(turn)
    ids = spark.createDataFrame([(0,), (2000,), (2000,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, ids).collect()}
    assert found.pop(2000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {conv: slow_report(turns) for conv, turns in by_id.items()}


def test_no_turns(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_runs_take_few_steps():
    """A million equal turns: their matrix comes from twenty squarings."""
    conversations.power.cache_clear()
    costs = conversations.part_costs("u" * 1_000_000)
    assert conversations.power.cache_info().misses == 20
    assert conversations.advance(costs, conversations.AT_END)[0] == 3 * 500_000
