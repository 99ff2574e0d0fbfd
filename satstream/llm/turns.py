"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation has an optional system turn and then pairs of a user's and
an assistant's turn. The cheapest edits that make a conversation sound are
found by dynamic programming over its turns: keep, delete or rerole a turn, or
insert an empty one. What a turn allows depends only on its role and fault, so
equal neighbours form a run. The costs of a run are a matrix from state to
state, multiplied by (min, +); its binary powers are kept and carry the costs
across runs of any length. Then the choices are unrolled turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import TASK_BITS, placed

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
BLANK = " \t\n\x0b\x0c\r"
#: What a turn may be: the initial of its role (x: no known one), in capitals if its text is cut off; digits must be deleted.
SYMBOLS = "suaxSUAX1234"
#: What has been written: nothing, the system turn, a user's turn, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The next role after each state, and the state it leads to.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
FAR = 1 << 60


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text), with its faults and its repair.

    Turns are ordered by number, null first, then by role and text. A turn has
    one fault at most: `blank` (no text), `duplicate` (role and text appeared before)
    or `truncated` (the last character is none of `.!?`). `gaps` counts missing
    numbers, `illegal` neighbours in the wrong order. `cost` and `audit` say what the repair
    takes, an initial per edit (Keep, Rerole, Delete, Insert); of equally cheap ones the first in
    ASCII order. `repaired_sha256` is the hash of the repaired `role:text` lines.

    A null role or text counts as one space, a null id is a conversation
    of its own. `conversations` names (conv_id) conversations to be reported even
    without turns: zeros, no edits, the hash of nothing. Turns are hashed one
    after the other, as long as a conversation may be; only one character per turn is held.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = placed(rows, ["conv_id", "turn", "role", "text"])
    judged = _judged(rows)
    found = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    pieces = judged.groupBy("conv_id", F.shiftright("place", TASK_BITS).alias("task")).agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "symbol"))), lambda s: s["symbol"]), "").alias("symbols"))
    symbols = pieces.groupBy("conv_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("task", "symbols"))), lambda s: s["symbols"]), "").alias("symbols"))
    # One row of findings leads the turns of each conversation; a conversation without turns has only an id.
    none = F.lit(None)
    leads = found.select("conv_id", F.lit(-2).alias("place"), none.alias("role"), none.alias("text"), none.alias("symbols"), "gaps", "blank", "duplicate", "truncated")
    parts = leads.unionByName(symbols.withColumn("place", F.lit(-1)), allowMissingColumns=True).unionByName(rows.select("conv_id", "place", "role", "text"), allowMissingColumns=True)
    if conversations is not None:
        parts = parts.unionByName(conversations.select("conv_id").distinct().withColumn("place", F.lit(-3)), allowMissingColumns=True)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_repaired, schema)


def _judged(rows: DataFrame) -> DataFrame:
    """(conv_id, place, turn, fault, symbol) of each turn."""
    end = F.rtrim("text", F.lit(BLANK))
    narrow = rows.select(
        "conv_id", "place", "turn", F.xxhash64("role", "text").alias("one"), F.xxhash64("text", "role", F.lit(1)).alias("two"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"), F.substring("role", 1, 1).alias("initial"),
    )
    # A place is unique, so a text that a conversation repeats often is no single task's work.
    firsts = narrow.groupBy("conv_id", "one", "two").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("cut"), "truncated")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.instr(F.lit(SYMBOLS[:3]), F.col("initial"))).otherwise(4)
    group = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 4).otherwise(8)
    return narrow.join(firsts, "place", "left").withColumn("fault", fault).select("conv_id", "place", "turn", "fault", F.substring(F.lit(SYMBOLS), role + group, F.lit(1)).alias("symbol"))


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next state) of what may be done with a turn, in ASCII order."""
    yield "D", DELETE, state
    if symbol.isdigit():
        return
    more = CUT_OFF if symbol.isupper() else 0
    role = symbol.lower()
    if role == "s" and state == START:
        yield "K", KEEP + more, SYSTEM
    if role == NEXT[state][0][0]:
        yield "K", KEEP + more, NEXT[state][1]
    yield "R", REROLE + more, NEXT[state][1]


@lru_cache(None)
def _inserts() -> np.ndarray:
    """Costs from state to state by inserted turns alone."""
    costs = np.full((4, 4), FAR)
    for state in range(4):
        at, cost = state, 0
        while cost < costs[state, at]:
            costs[state, at] = cost
            at, cost = NEXT[at][1], cost + INSERT
    return costs


def _times(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.minimum(FAR, (one[:, :, None] + other[None]).min(axis=1))


@lru_cache(None)
def _power(symbol: str, doublings: int) -> np.ndarray:
    """Costs from state to state of 2 ** doublings equal turns, with inserts before each."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return _times(half, half)
    turn = np.full((4, 4), FAR)
    for state in range(4):
        for _, cost, after in _edits(symbol, state):
            turn[state, after] = min(turn[state, after], cost)
    return _times(_inserts(), turn)


def _across(symbol: str, length: int, after: np.ndarray) -> np.ndarray:
    """The costs before a run, by state, from those after it."""
    for doublings in range(length.bit_length()):
        if length >> doublings & 1:
            after = np.minimum(FAR, (_power(symbol, doublings) + after).min(axis=1))
    return after


#: Turns of a run whose choices are held at once while they are unrolled.
STRETCH = 1 << 16


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The cost and the edits' initials of the cheapest repair; of equally cheap ones the first in ASCII order."""
    return _short(symbols) if len(symbols) <= 12 else _cheapest(symbols)


def _cheapest(symbols: str) -> tuple[int, str]:
    end = np.array([0, FAR, FAR, 0])
    end = np.minimum(FAR, (_inserts() + end).min(axis=1))
    stretches = [(symbol, min(STRETCH, length - start)) for symbol, run in groupby(symbols) for length in (sum(1 for _ in run),) for start in range(0, length, STRETCH)]
    after = [end]
    for symbol, length in reversed(stretches):
        after.append(_across(symbol, length, after[-1]))
    cost = int(after.pop()[START])
    state, audit = START, []
    for symbol, length in stretches:
        costs, choices = tuple(after.pop().tolist()), []
        for _ in range(length):
            costs, edits = _turn(symbol, costs)
            choices.append(edits)
        for edits in reversed(choices):
            letters, state = edits[state]
            audit.append(letters)
    while end[state]:
        state = NEXT[state][1]
        audit.append("I")
    return cost, "".join(audit)


_short = lru_cache(1 << 16)(_cheapest)


@lru_cache(1 << 16)
def _turn(symbol: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """The costs before a turn and its choice in each state, from the costs after it.

    Only differences of costs matter here, so the least is taken off. Long runs soon repeat them.
    """
    before = (_power(symbol, 0) + np.array(after)).min(axis=1).tolist()
    choices = tuple(_choice(symbol, state, before, after) for state in range(4))
    return tuple(cost - min(before) for cost in before), choices


def _choice(symbol: str, state: int, before: list[int], after: tuple[int, ...]) -> tuple[str, int]:
    """The inserts before a turn and the turn's own edit, the first in ASCII order that lose nothing, and the state after them."""
    edits = ""
    while True:
        options = [(letter, cost + after[to], to) for letter, cost, to in _edits(symbol, state)]
        options.append(("I", INSERT + before[NEXT[state][1]], NEXT[state][1]))
        letter, _, to = min(option for option in options if option[1] == before[state])
        edits, state = edits + letter, to
        if letter != "I":
            return edits, state


def _illegal(symbols: str) -> int:
    roles = symbols.lower().translate(str.maketrans("1234", "suax"))
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


class _Repair:
    """The repair of one conversation, whose turns arrive one by one."""

    def __init__(self, conv_id):
        self.row = {"conv_id": conv_id, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": ""}
        self.hash, self.at, self.state, self.lines = hashlib.sha256(), 0, START, 0

    def add(self, place: int, role: str | None, text: str | None, symbols: str | None, counts: dict) -> None:
        if place == -2:
            self.row |= counts
        elif place == -1:
            cost, audit = cheapest_edits(symbols)
            self.row |= {"illegal": _illegal(symbols), "cost": cost, "audit": audit}
        elif place >= 0:
            self._inserts()
            edit = self.row["audit"][self.at]
            self.at += 1
            if edit == "R":
                role = NEXT[self.state][0]
            if edit != "D":
                self._write(role, text)

    def _inserts(self) -> None:
        audit = self.row["audit"]
        while audit[self.at : self.at + 1] == "I":
            self.at += 1
            self._write(NEXT[self.state][0], "")

    def _write(self, role: str, text: str) -> None:
        self.state = SYSTEM if role[0] == "s" else NEXT[self.state][1]
        self.hash.update(f"{chr(10) * bool(self.lines)}{role}:{text}".encode())
        self.lines += 1

    def done(self) -> dict:
        self._inserts()
        return self.row | {"repaired_sha256": self.hash.hexdigest()}


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = ("gaps", "blank", "duplicate", "truncated")
    current, done, schema = None, [], None
    for batch in batches:
        schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *[(c, pa.int64()) for c in (*counts, "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())])
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text", "symbols", *counts)]
        for conv_id, place, role, text, symbols, *found in zip(*columns):
            if current is None or current.row["conv_id"] != conv_id:
                if current:
                    done.append(current.done())
                current = _Repair(conv_id)
            current.add(place, role, text, symbols, dict(zip(counts, found)))
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if current:
        yield pa.RecordBatch.from_pylist([current.done()], schema)
