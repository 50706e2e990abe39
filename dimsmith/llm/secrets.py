"""Secrets in texts: credentials that were assigned, access keys, tokens and long hexadecimal strings.

All rules are compiled into one deterministic automaton that reads a text
backwards. A single pass over the bytes so tells where matches of any rule
begin; only from there, the rule's own automaton reads forward to the end of
the longest match. Most texts have no match and are done after the first pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from operator import getitem
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from dimsmith.llm.automaton import Automaton


class Rule(NamedTuple):
    """A kind of secret. Matches are leftmost, longest and do not overlap; shorter ones than ``least`` are dropped.

    ``least`` counts the whole match, or what follows ``:`` or ``=`` and a quote where ``assigned``.
    """

    kind: str
    pattern: bytes
    least: int
    assigned: bool = False


RULES = (
    Rule("assign", rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6, True),
    Rule("access", rb"AKIA[A-Z0-9]+", 20),
    Rule("hex", rb"[0-9a-f]{24,}", 24),
    Rule("github", rb"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("private", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
)
BASE = ("assign", "access", "hex")


class Scanner:
    """Finds the spans of all ``rules``."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.starts = Automaton([r.pattern for r in rules], backwards=True, anywhere=True)
        self.ends = [Automaton([r.pattern]) for r in rules]
        self.first_pass = self._linked()

    def _linked(self) -> list:
        """The backward automaton with each state as the list of its next states; None once any rule has matched."""
        found: list = []
        found.extend([found] * 256)
        states: list[list] = [found if accepts else [] for accepts in self.starts.accepts.tolist()]
        for state, row in zip(states, self.starts.table.tolist()):
            if state is not found:
                state.extend(states[row[c]] for c in self.starts.byte_class)
        self.found = found
        return states[self.starts.start]

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, kind) of every match in code points, by start, then in the order of the rules."""
        data = text.encode("utf-8", "surrogatepass")
        if reduce(getitem, reversed(data), self.first_pass) is not self.found:
            return []
        begins: list[list[int]] = [[] for _ in self.rules]
        table, accepts, state = self.starts.table.tolist(), self.starts.accepts.tolist(), self.starts.start
        for at, column in zip(range(len(data) - 1, -1, -1), reversed(data.translate(self.starts.byte_class))):
            state = table[state][column]
            if accepts[state]:
                for k, begin in enumerate(begins):
                    if accepts[state] >> k & 1:
                        begin.append(at)
        found = []
        for k, (rule, begin) in enumerate(zip(self.rules, begins)):
            free = 0
            for start in reversed(begin):
                if start >= free:
                    free = self._end(k, data, start)
                    if self._length(rule, data[start:free]) >= rule.least:
                        found.append((start, k, free))
        place = (lambda i: i) if len(data) == len(text) else (lambda i: len(data[:i].decode("utf-8", "surrogatepass")))
        return [(place(start), place(end), self.rules[k].kind) for start, k, end in sorted(found)]

    def _end(self, k: int, data: bytes, start: int) -> int:
        rule = self.ends[k]
        table, accepts, state, end = self._tables(k), rule.accepts, rule.start, start
        for at in range(start, len(data)):
            state = table[state][rule.byte_class[data[at]]]
            if accepts[state]:
                end = at + 1
            elif state == self._dead(k):
                break
        return end

    @cache
    def _tables(self, k: int) -> list[list[int]]:
        return self.ends[k].table.tolist()

    @cache
    def _dead(self, k: int) -> int:
        """The state that nothing leads out of."""
        rule = self.ends[k]
        return next((s for s, row in enumerate(self._tables(k)) if not rule.accepts[s] and set(row) == {s}), -1)

    @staticmethod
    def _length(rule: Rule, match: bytes) -> int:
        if not rule.assigned:
            return len(match)
        value = match[min(i for i in (match.find(b":"), match.find(b"=")) if i >= 0) + 1 :].lstrip(b" ")
        return len(value) - (value[:1] in (b'"', b"'"))


@cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One compiled scanner for each worker process."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: an array of (start, end, kind), positions in code points.

    Whole texts are read; a null or empty one has no spans. Repeated rows each get their own.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in scanner(rules).spans(t)] for t in frame["text"].fillna("")]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(batches, f"doc_id {kind}, spans array<struct<start:long,end:long,kind:string>>")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of secrets in every document, with a digest of those of the three basic kinds."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    basic = f"filter(spans, s -> s.kind in {BASE})"
    return found.selectExpr(
        "doc_id",
        *[f"cast(size(filter(spans, s -> s.kind = '{k}')) as long) as n_{k}" for k in BASE],
        f"sha2({listed.format(basic)}, 256) as base_sha256",
        f"{listed.format('spans')} as spans",
    )
